WITH rec AS (SELECT topic, "partition", "offset", "timestamp" AS broker_time, decode(value) AS txt FROM ad_topic_records),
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
e AS (SELECT *, CASE WHEN t_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(trunc(CAST(json_extract(js, '$.timestamp') AS DOUBLE)) AS BIGINT)
                     WHEN t_t = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.timestamp'), '-?[0-9]+')
                     THEN TRY_CAST(json_extract_string(js, '$.timestamp') AS BIGINT) END AS ts FROM r WHERE coalesce(is_object, FALSE))
SELECT topic, "partition", "offset", CASE WHEN t_e = 'VARCHAR' THEN json_extract_string(js, '$.eventType') WHEN t_e IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.eventType') AS VARCHAR) END AS eventType, CASE WHEN t_u = 'VARCHAR' THEN json_extract_string(js, '$.uid') WHEN t_u IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.uid') AS VARCHAR) END AS uid, ts AS "timestamp",
       CASE WHEN t_i = 'VARCHAR' THEN json_extract_string(js, '$.ip') WHEN t_i IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.ip') AS VARCHAR) END AS ip, CASE WHEN t_m = 'VARCHAR' THEN json_extract_string(js, '$.impressionId') WHEN t_m IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(js, '$.impressionId') AS VARCHAR) END AS impressionId, to_timestamp(ts) AS event_time
FROM e WHERE ts IS NOT NULL
