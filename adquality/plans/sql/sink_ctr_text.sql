WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
passed AS (SELECT * FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
burst AS (
  SELECT uid, window_start, n_clicks, seq, eventType, "timestamp", ip, impressionId FROM (
    SELECT *, count(*) OVER (PARTITION BY uid, window_start) AS n_clicks,
           row_number() OVER (PARTITION BY uid, window_start ORDER BY "timestamp", seq) AS rn
    FROM (SELECT *, "timestamp" - "timestamp" % 5 AS window_start FROM passed WHERE uid IS NOT NULL)
  ) WHERE rn = 1),
survivors AS (SELECT seq, eventType, uid, "timestamp", ip, impressionId FROM burst WHERE n_clicks < 3),
ipc AS (
  SELECT m.uid, m.window_start, n.n_ips
  FROM (SELECT *, row_number() OVER (PARTITION BY uid, window_start ORDER BY "timestamp", seq) AS rn
        FROM (SELECT *, "timestamp" - "timestamp" % 60 AS window_start FROM survivors)) m
  JOIN (SELECT uid, window_start, count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS n_ips
        FROM (SELECT uid, ip, "timestamp" - "timestamp" % 60 AS window_start FROM survivors) GROUP BY ALL) n
    ON m.uid = n.uid AND m.window_start = n.window_start
  WHERE m.rn = 1),
raw_c AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks FROM click_capture WHERE uid IS NOT NULL GROUP BY ALL),
clean_c AS (SELECT uid, window_start, count(*) AS clicks FROM ipc WHERE n_ips <= 3 GROUP BY ALL),
d AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays FROM display_capture WHERE uid IS NOT NULL GROUP BY ALL)
SELECT 'raw' AS stage, CAST(CAST(clicks AS DOUBLE) / displays AS VARCHAR) AS line FROM raw_c JOIN d USING (uid, window_start)
UNION ALL
SELECT 'cleaned' AS stage, CAST(CAST(clicks AS DOUBLE) / displays AS VARCHAR) AS line FROM clean_c JOIN d USING (uid, window_start)
