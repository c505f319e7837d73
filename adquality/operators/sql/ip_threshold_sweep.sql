WITH minutes AS (
  SELECT uid, "timestamp" - "timestamp" % 60 AS w, count(*) AS n_clicks,
         count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS n_ips
  FROM click_capture WHERE uid IS NOT NULL GROUP BY ALL),
limits AS (SELECT range AS max_ips FROM range(1, 11))
SELECT CAST(l.max_ips AS BIGINT) AS max_ips, count(m.uid) AS n_user_minutes, count(DISTINCT m.uid) AS n_users,
       CAST(coalesce(sum(m.n_clicks), 0) AS BIGINT) AS n_clicks
FROM limits l LEFT JOIN minutes m ON m.n_ips > l.max_ips GROUP BY l.max_ips
