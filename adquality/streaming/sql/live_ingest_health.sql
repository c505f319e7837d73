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
timed AS (
  SELECT topic, CAST(floor(epoch(broker_time)) AS BIGINT) AS arrival, CASE WHEN reason IS NULL THEN CAST(trunc(CAST(json_extract(js, '$.timestamp') AS DOUBLE)) AS BIGINT) END AS t FROM r),
raw_rows AS (SELECT topic, CAST(floor(epoch("timestamp")) AS BIGINT) AS arrival FROM ad_topic_records),
counted AS (SELECT topic, arrival - arrival % 60 AS window_start, count(*) AS n FROM raw_rows GROUP BY ALL)
SELECT topic, window_start, count(*) AS records, any_value(n) - count(*) AS copies,
       count(*) FILTER (t <= arrival AND t - t % 60 + 60 > arrival) AS on_time, count(*) FILTER (t - t % 60 + 60 <= arrival) AS late,
       count(*) FILTER (t > arrival) AS ahead, count(*) FILTER (t IS NULL) AS quarantined, max(arrival - t) AS max_delay
FROM (SELECT *, arrival - arrival % 60 AS window_start FROM timed) JOIN counted USING (topic, window_start)
GROUP BY topic, window_start
