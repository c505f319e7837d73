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
burst AS (
  SELECT uid, window_start, n_clicks, seq, eventType, "timestamp", ip, impressionId FROM (
    SELECT *, count(*) OVER (PARTITION BY uid, window_start) AS n_clicks,
           row_number() OVER (PARTITION BY uid, window_start ORDER BY "timestamp", seq) AS rn
    FROM (SELECT *, "timestamp" - "timestamp" % 5 AS window_start FROM passed WHERE uid IS NOT NULL)
  ) WHERE rn = 1),
survivors AS (SELECT seq, eventType, uid, "timestamp", ip, impressionId FROM burst WHERE n_clicks < 3),
ipc AS (
  SELECT m.uid, m.window_start, n.n_ips, m.seq, m.eventType, m."timestamp", m.ip, m.impressionId
  FROM (SELECT *, row_number() OVER (PARTITION BY uid, window_start ORDER BY "timestamp", seq) AS rn
        FROM (SELECT *, "timestamp" - "timestamp" % 60 AS window_start FROM survivors WHERE uid IS NOT NULL)) m
  JOIN (SELECT uid, window_start,
               CAST(count(DISTINCT ip) + max(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_ips
        FROM (SELECT uid, ip, "timestamp" - "timestamp" % 60 AS window_start FROM survivors WHERE uid IS NOT NULL)
        GROUP BY uid, window_start) n
    ON m.uid = n.uid AND m.window_start = n.window_start
  WHERE m.rn = 1),
clean AS (SELECT seq, eventType, uid, "timestamp", ip, impressionId, window_start FROM ipc WHERE n_ips <= 3),
c AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks
       FROM clean WHERE uid IS NOT NULL GROUP BY ALL),
d AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays
       FROM ddisplays WHERE uid IS NOT NULL GROUP BY ALL),
raw_c AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks FROM dclicks WHERE uid IS NOT NULL GROUP BY ALL)
SELECT 'blocked_ip' AS detector, 'Event(' || coalesce(eventType, 'null') || ',' || coalesce(uid, 'null') || ',' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || ',' || coalesce(ip, 'null') || ',' || coalesce(impressionId, 'null') || ')' AS line FROM dclicks c WHERE EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)
UNION ALL SELECT 'too_many_clicks', 'Event(' || coalesce(eventType, 'null') || ',' || coalesce(uid, 'null') || ',' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || ',' || coalesce(ip, 'null') || ',' || coalesce(impressionId, 'null') || ')' FROM burst WHERE n_clicks >= 3
UNION ALL SELECT 'too_many_ips', 'Event(' || coalesce(eventType, 'null') || ',' || coalesce(uid, 'null') || ',' || coalesce(CAST("timestamp" AS VARCHAR), 'null') || ',' || coalesce(ip, 'null') || ',' || coalesce(impressionId, 'null') || ')' FROM ipc WHERE n_ips > 3
