WITH clicks_once AS (SELECT DISTINCT * FROM click_capture),
blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
passed AS (SELECT * FROM clicks_once c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
s2 AS (
  SELECT * FROM passed p WHERE uid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM (SELECT uid, "timestamp" - "timestamp" % 5 AS w FROM passed WHERE uid IS NOT NULL
                   GROUP BY ALL HAVING count(*) >= 3) g
    WHERE g.uid = p.uid AND g.w = p."timestamp" - p."timestamp" % 5)),
s3 AS (
  SELECT * FROM s2 p WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT uid, "timestamp" - "timestamp" % 60 AS w FROM s2
                   GROUP BY ALL HAVING count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) > 3) g
    WHERE g.uid = p.uid AND g.w = p."timestamp" - p."timestamp" % 60))
SELECT seq, eventType, uid, "timestamp", ip, impressionId, display_seq, display_timestamp FROM (
  SELECT c.*, d.seq AS display_seq, d."timestamp" AS display_timestamp,
         row_number() OVER (PARTITION BY c.uid, c.impressionId ORDER BY c."timestamp", c.seq, d."timestamp" DESC, d.seq DESC) AS rn
  FROM s3 c JOIN display_capture d ON c.uid = d.uid AND c.impressionId = d.impressionId AND d."timestamp" <= c."timestamp"
) WHERE rn = 1
