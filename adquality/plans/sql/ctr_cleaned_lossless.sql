WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
passed AS (SELECT * FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
s2 AS (
  SELECT * FROM passed p WHERE uid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT uid, "timestamp" - "timestamp" % 5 AS w FROM passed WHERE uid IS NOT NULL
                   GROUP BY ALL HAVING count(*) >= 3) g
    WHERE g.uid = p.uid AND g.w = p."timestamp" - p."timestamp" % 5)),
s3 AS (
  SELECT * FROM s2 p WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT uid, "timestamp" - "timestamp" % 60 AS w FROM s2
                   GROUP BY ALL HAVING count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) > 3) g
    WHERE g.uid = p.uid AND g.w = p."timestamp" - p."timestamp" % 60)),
c AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks
       FROM s3 WHERE uid IS NOT NULL GROUP BY ALL),
d AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays
       FROM display_capture WHERE uid IS NOT NULL GROUP BY ALL)
SELECT uid, window_start, clicks, displays, CAST(clicks AS DOUBLE) / displays AS ctr FROM c JOIN d USING (uid, window_start)
