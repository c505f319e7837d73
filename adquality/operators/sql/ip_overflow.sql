WITH RECURSIVE ev AS (SELECT * FROM click_capture WHERE uid IS NOT NULL),
secs AS (SELECT DISTINCT uid, "timestamp" AS t FROM ev),
periods(uid, ps) AS (
  SELECT uid, min(t) FROM secs GROUP BY uid
  UNION ALL
  SELECT s.uid, min(s.t) FROM periods p JOIN secs s ON s.uid = p.uid AND s.t >= p.ps + 60 GROUP BY s.uid),
tagged AS (SELECT e.*, p.ps AS period_start FROM ev e JOIN periods p ON e.uid = p.uid AND e."timestamp" >= p.ps AND e."timestamp" < p.ps + 60),
firsts AS (SELECT uid, period_start, ip, arg_min(seq, ("timestamp", seq)) AS fs, min("timestamp") AS ft FROM tagged GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY uid, period_start ORDER BY ft, fs) AS rk FROM firsts)
SELECT t.seq, t.eventType, t.uid, t."timestamp", t.ip, t.impressionId, t.period_start
FROM tagged t JOIN ranked r ON t.uid = r.uid AND t.period_start = r.period_start AND t.ip IS NOT DISTINCT FROM r.ip
WHERE r.rk > 10
