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
  SELECT m.uid, m.window_start, n.n_ips, m.seq, m.eventType, m."timestamp", m.ip, m.impressionId
  FROM (SELECT *, row_number() OVER (PARTITION BY uid, window_start ORDER BY "timestamp", seq) AS rn
        FROM (SELECT *, "timestamp" - "timestamp" % 60 AS window_start FROM survivors WHERE uid IS NOT NULL)) m
  JOIN (SELECT uid, window_start,
               CAST(count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_ips
        FROM (SELECT uid, ip, "timestamp" - "timestamp" % 60 AS window_start FROM survivors WHERE uid IS NOT NULL)
        GROUP BY uid, window_start) n
    ON m.uid = n.uid AND m.window_start = n.window_start
  WHERE m.rn = 1)
SELECT * FROM ipc WHERE n_ips <= 3
