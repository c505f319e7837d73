WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
c AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, "timestamp" - "timestamp" % 5 AS w5, ip,
             EXISTS (SELECT 1 FROM blocked b WHERE b.ip = x.ip) AS is_blocked
      FROM click_capture x WHERE uid IS NOT NULL),
cm AS (SELECT uid, window_start, count(*) AS clicks, count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS distinct_ips,
              count(*) FILTER (WHERE is_blocked) AS blocked_clicks FROM c GROUP BY ALL),
c5 AS (SELECT uid, window_start, max(n) AS max_clicks_5s FROM (SELECT uid, window_start, w5, count(*) AS n FROM c GROUP BY ALL) GROUP BY ALL),
dm AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays FROM display_capture WHERE uid IS NOT NULL GROUP BY ALL),
keys AS (SELECT uid, window_start FROM cm UNION SELECT uid, window_start FROM dm)
SELECT k.uid, k.window_start, coalesce(cm.clicks, 0) AS clicks, coalesce(dm.displays, 0) AS displays,
       CAST(coalesce(cm.distinct_ips, 0) AS BIGINT) AS distinct_ips, coalesce(c5.max_clicks_5s, 0) AS max_clicks_5s,
       coalesce(cm.blocked_clicks, 0) AS blocked_clicks
FROM keys k LEFT JOIN cm USING (uid, window_start) LEFT JOIN c5 USING (uid, window_start) LEFT JOIN dm USING (uid, window_start)
