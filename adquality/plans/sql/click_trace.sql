WITH listed AS (
  SELECT c.*, coalesce(c.ip IN (SELECT ip FROM ip_blocklist WHERE ip IS NOT NULL), FALSE) AS blocked FROM click_capture c),
bursts AS (
  SELECT *, count(*) OVER w AS n_clicks, row_number() OVER (w ORDER BY "timestamp", seq) AS in_burst
  FROM listed WHERE NOT blocked AND uid IS NOT NULL WINDOW w AS (PARTITION BY uid, "timestamp" // 5)),
kept AS (SELECT * FROM bursts WHERE n_clicks < 3 AND in_burst = 1),
addresses AS (SELECT uid, "timestamp" // 60 AS m, count(DISTINCT coalesce(ip, '<null>')) AS n_ips FROM kept GROUP BY ALL),
minutes AS (
  SELECT k.*, n_ips, row_number() OVER (PARTITION BY k.uid, m ORDER BY "timestamp", seq) AS in_minute
  FROM kept k JOIN addresses a ON a.uid = k.uid AND a.m = k."timestamp" // 60)
SELECT seq, eventType, uid, "timestamp", ip, impressionId, CASE WHEN blocked THEN 'blocked_ip' ELSE 'no_user' END AS outcome
FROM listed WHERE blocked OR uid IS NULL
UNION ALL
SELECT seq, eventType, uid, "timestamp", ip, impressionId, CASE WHEN n_clicks >= 3 THEN 'burst' ELSE 'burst_merged' END
FROM bursts WHERE n_clicks >= 3 OR in_burst > 1
UNION ALL
SELECT seq, eventType, uid, "timestamp", ip, impressionId,
       CASE WHEN n_ips > 3 THEN 'many_ips' WHEN in_minute = 1 THEN 'clean' ELSE 'minute_merged' END
FROM minutes
