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
decoded AS (SELECT broker_time, topic, "partition", "offset", CASE topic WHEN 'clicks' THEN 'click' WHEN 'displays' THEN 'display' END AS role,
       CASE WHEN t_e = 'VARCHAR' THEN json_extract_string(js, '$.eventType') WHEN t_e IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.eventType') AS VARCHAR) END AS eventType, CASE WHEN t_u = 'VARCHAR' THEN json_extract_string(js, '$.uid') WHEN t_u IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.uid') AS VARCHAR) END AS uid, CAST(trunc(CAST(json_extract(js, '$.timestamp') AS DOUBLE)) AS BIGINT) AS "timestamp",
       CASE WHEN t_i = 'VARCHAR' THEN json_extract_string(js, '$.ip') WHEN t_i IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.ip') AS VARCHAR) END AS ip, CASE WHEN t_m = 'VARCHAR' THEN json_extract_string(js, '$.impressionId') WHEN t_m IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.impressionId') AS VARCHAR) END AS impressionId,
       to_timestamp(CAST(trunc(CAST(json_extract(js, '$.timestamp') AS DOUBLE)) AS BIGINT)) AS event_time
FROM r WHERE reason IS NULL),
clicks AS (SELECT uid, ip, "partition", "offset", least("timestamp", CAST(floor(epoch(broker_time)) AS BIGINT)) AS t FROM decoded WHERE role = 'click'),
seconds AS (SELECT uid, t, count(*) AS n FROM clicks GROUP BY ALL),
full_spans AS (SELECT a.uid, a.t FROM seconds a JOIN seconds b ON a.uid = b.uid AND b.t BETWEEN a.t AND a.t + 4 GROUP BY ALL HAVING sum(b.n) >= 3),
many AS (SELECT uid, t - t % 60 AS m FROM clicks GROUP BY ALL HAVING count(DISTINCT ip) > 3),
flags AS (
  SELECT uid, t, t - t % 60 AS m, EXISTS (SELECT 1 FROM ip_blocklist l WHERE l.ip = c.ip) AS blocked_ip,
         EXISTS (SELECT 1 FROM full_spans s WHERE s.uid = c.uid AND c.t BETWEEN s.t AND s.t + 4) AS burst,
         EXISTS (SELECT 1 FROM many g WHERE g.uid = c.uid AND g.m = c.t - c.t % 60) AS many_ips
  FROM clicks c),
runs AS (SELECT *, m - 60 * dense_rank() OVER (PARTITION BY uid ORDER BY m) AS run FROM flags WHERE blocked_ip OR burst OR many_ips)
SELECT uid, min(t) AS start_time, max(t) AS end_time, count(*) AS clicks, count(*) FILTER (blocked_ip) AS blocked_ip,
       count(*) FILTER (burst) AS burst, count(*) FILTER (many_ips) AS many_ips
FROM runs GROUP BY uid, run
