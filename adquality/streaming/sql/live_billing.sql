WITH rec AS (SELECT topic, "partition", "offset", "timestamp" AS broker_time, decode(value) AS txt FROM (SELECT DISTINCT * FROM ad_topic_records)),
p AS (SELECT *, TRY_CAST(txt AS JSON) AS js FROM rec),
k AS (SELECT *,
        js IS NOT NULL AND json_type(js) = 'OBJECT' AS is_object,
        json_type(js, '$.eventType') AS t_e, json_type(js, '$.uid') AS t_u, json_type(js, '$.timestamp') AS t_t,
        json_type(js, '$.ip') AS t_i, json_type(js, '$.impressionId') AS t_m FROM p),
r AS (SELECT *,
        CASE WHEN NOT coalesce(is_object, FALSE) THEN 'malformed'
             WHEN NOT (coalesce(t_e IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)
                   AND coalesce(t_u IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)
                   AND coalesce(t_t IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)
                   AND coalesce(t_i IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)
                   AND coalesce(t_m IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), FALSE)) THEN 'missing_field'
             WHEN t_t = 'VARCHAR' THEN 'bad_timestamp' END AS reason FROM k),
decoded AS (SELECT topic, "partition", "offset", CASE topic WHEN 'clicks' THEN 'click' WHEN 'displays' THEN 'display' END AS role,
       CASE WHEN t_e = 'VARCHAR' THEN json_extract_string(js, '$.eventType') WHEN t_e IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.eventType') AS VARCHAR) END AS eventType, CASE WHEN t_u = 'VARCHAR' THEN json_extract_string(js, '$.uid') WHEN t_u IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.uid') AS VARCHAR) END AS uid, CAST(trunc(CAST(json_extract(js, '$.timestamp') AS DOUBLE)) AS BIGINT) AS "timestamp",
       CASE WHEN t_i = 'VARCHAR' THEN json_extract_string(js, '$.ip') WHEN t_i IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.ip') AS VARCHAR) END AS ip, CASE WHEN t_m = 'VARCHAR' THEN json_extract_string(js, '$.impressionId') WHEN t_m IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.impressionId') AS VARCHAR) END AS impressionId,
       to_timestamp(CAST(trunc(CAST(json_extract(js, '$.timestamp') AS DOUBLE)) AS BIGINT)) AS event_time
FROM r WHERE reason IS NULL),
dclicks AS (SELECT CAST("partition" AS BIGINT) * 1099511627776 + "offset" AS seq, eventType, uid, "timestamp", ip, impressionId FROM decoded WHERE role = 'click'),
ddisplays AS (SELECT CAST("partition" AS BIGINT) * 1099511627776 + "offset" AS seq, eventType, uid, "timestamp", ip, impressionId FROM decoded WHERE role = 'display'),
blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL),
passed AS (SELECT * FROM dclicks c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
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
SELECT uid, impressionId, CAST(seq // 1099511627776 AS INTEGER) AS "partition", seq % 1099511627776 AS "offset", "timestamp", ip, display_timestamp FROM (
  SELECT c.*, d."timestamp" AS display_timestamp,
         row_number() OVER (PARTITION BY c.uid, c.impressionId ORDER BY c."timestamp", c.seq, d."timestamp" DESC) AS rn
  FROM s3 c JOIN ddisplays d ON c.uid = d.uid AND c.impressionId = d.impressionId
   AND d."timestamp" BETWEEN c."timestamp" - 600 AND c."timestamp"
) WHERE rn = 1
