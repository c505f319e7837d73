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
             WHEN t_t = 'VARCHAR' THEN 'bad_timestamp' END AS reason FROM k)
SELECT topic, "partition", "offset", txt AS value, reason FROM r WHERE reason IS NOT NULL
