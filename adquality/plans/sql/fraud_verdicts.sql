WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
bursts AS (SELECT uid, "timestamp" - "timestamp" % 5 AS w FROM click_capture WHERE uid IS NOT NULL
                GROUP BY ALL HAVING count(*) >= 3),
manyips AS (SELECT uid, "timestamp" - "timestamp" % 60 AS w FROM click_capture WHERE uid IS NOT NULL
                GROUP BY ALL HAVING count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) > 3),
verdicts AS (
  SELECT c.seq, c.eventType, c.uid, c."timestamp", c.ip, c.impressionId,
         EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip) AS blocked_ip,
         EXISTS (SELECT 1 FROM bursts g WHERE g.uid = c.uid AND g.w = c."timestamp" - c."timestamp" % 5) AS burst,
         EXISTS (SELECT 1 FROM manyips g WHERE g.uid = c.uid AND g.w = c."timestamp" - c."timestamp" % 60) AS many_ips
  FROM click_capture c)
SELECT *, blocked_ip OR burst OR many_ips AS is_fraud FROM verdicts
