WITH spans AS (
  SELECT 'click' AS role, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
         max("timestamp") - min("timestamp") AS span_seconds FROM click_capture
  UNION ALL
  SELECT 'display', min("timestamp"), max("timestamp"), max("timestamp") - min("timestamp") FROM display_capture), g AS (SELECT (SELECT count(*) FROM click_capture) AS clicks, (SELECT count(*) FROM display_capture) AS displays), ipu AS (SELECT uid, count(ip) AS n_ip_rows, count(DISTINCT ip) AS n_distinct_ips
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid), bb AS (SELECT uid, floor("timestamp" / 2)::BIGINT AS bucket, count(*) AS n_clicks
       FROM click_capture WHERE uid IS NOT NULL GROUP BY ALL HAVING count(*) > 2), cpi AS (SELECT ip, count(*) AS n_clicks, count(DISTINCT uid) AS n_distinct_uids
        FROM click_capture WHERE ip IS NOT NULL GROUP BY ip), cpu AS (SELECT uid, count(*) AS n_clicks, count(DISTINCT impressionId) AS n_distinct_impressions
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid), lj AS (
  SELECT c.seq, c.eventType, c.uid, c."timestamp", c.ip, c.impressionId, d.seq AS display_seq, d."timestamp" AS timestamp_display, d.ip AS ip_display
  FROM click_capture c LEFT JOIN display_capture d ON c.uid = d.uid AND c.impressionId = d.impressionId),
ub AS (SELECT * FROM lj WHERE timestamp_display IS NULL OR timestamp_display > "timestamp")
SELECT * FROM (VALUES
  ('click_rows', (SELECT CAST(count(*) AS DOUBLE) FROM click_capture)),
  ('display_rows', (SELECT CAST(count(*) AS DOUBLE) FROM display_capture)),
  ('click_span_seconds', (SELECT CAST(span_seconds AS DOUBLE) FROM spans WHERE role = 'click')),
  ('display_span_seconds', (SELECT CAST(span_seconds AS DOUBLE) FROM spans WHERE role = 'display')),
  ('global_ctr', (SELECT CASE WHEN displays > 0 THEN CAST(clicks AS DOUBLE) / displays END FROM g)),
  ('users_over_ip_limit', (SELECT CAST(count(*) AS DOUBLE) FROM ipu WHERE n_ip_rows > 3)),
  ('bucket_burst_groups', (SELECT CAST(count(*) AS DOUBLE) FROM bb)),
  ('heavy_ips', (SELECT CAST(count(*) AS DOUBLE) FROM cpi WHERE n_clicks > 50)),
  ('heavy_users', (SELECT CAST(count(*) AS DOUBLE) FROM cpu WHERE n_clicks > 50)),
  ('unbacked_click_rows', (SELECT CAST(count(*) AS DOUBLE) FROM ub)),
  ('unbacked_click_span_seconds', (SELECT CAST(max("timestamp") - min("timestamp") AS DOUBLE) FROM ub))
) t(metric, value)
