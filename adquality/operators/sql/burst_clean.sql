WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
passed AS (SELECT * FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
burst AS (
  SELECT uid, window_start, n_clicks, seq, eventType, "timestamp", ip, impressionId FROM (
    SELECT *, count(*) OVER (PARTITION BY uid, window_start) AS n_clicks,
           row_number() OVER (PARTITION BY uid, window_start ORDER BY "timestamp", seq) AS rn
    FROM (SELECT *, "timestamp" - "timestamp" % 5 AS window_start FROM passed WHERE uid IS NOT NULL)
  ) WHERE rn = 1)
SELECT seq, eventType, uid, "timestamp", ip, impressionId, window_start, n_clicks FROM burst WHERE n_clicks < 3
