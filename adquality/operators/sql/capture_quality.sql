SELECT 'click' AS role, m.metric, m.value FROM (
  SELECT
    (SELECT count(*) FROM click_capture) AS rows,
    (SELECT count(DISTINCT seq) FROM click_capture) AS distinct_seq,
    (SELECT count(*) FROM (SELECT DISTINCT eventType, uid, "timestamp", ip, impressionId FROM click_capture)) AS events,
    (SELECT count(*) FILTER (WHERE uid IS NULL) FROM click_capture) AS null_uid,
    (SELECT count(*) FILTER (WHERE ip IS NULL) FROM click_capture) AS null_ip,
    (SELECT count(*) FILTER (WHERE impressionId IS NULL) FROM click_capture) AS null_impression,
    (SELECT count(*) FILTER (WHERE eventType IS NULL OR eventType <> 'click') FROM click_capture) AS bad_event_type,
    (SELECT count(*) FILTER (WHERE ip IS NOT NULL AND NOT (
        regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
        AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: coalesce(TRY_CAST(x AS BIGINT) <= 255, FALSE)))))
     FROM click_capture) AS non_ipv4,
    (SELECT count(*) FILTER (WHERE uid IS NOT NULL AND length(uid) NOT IN (36, 38)) FROM click_capture) AS odd_uid,
    (SELECT count(*) FROM (SELECT 'click' AS role, seq, eventType, uid, "timestamp", ip, impressionId, watermark, window_end FROM (
  SELECT *, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
         "timestamp" - "timestamp" % 60 + 60 AS window_end
  FROM click_capture) WHERE watermark >= window_end)) AS late_rows
) q, LATERAL (VALUES
  ('rows', q.rows), ('distinct_seq', q.distinct_seq), ('replayed_rows', q.rows - q.distinct_seq),
  ('repeated_events', q.rows - q.events), ('null_uid', q.null_uid), ('null_ip', q.null_ip),
  ('null_impression', q.null_impression), ('bad_event_type', q.bad_event_type), ('non_ipv4', q.non_ipv4),
  ('odd_uid', q.odd_uid), ('late_rows', q.late_rows)) m(metric, value)
UNION ALL
SELECT 'display' AS role, m.metric, m.value FROM (
  SELECT
    (SELECT count(*) FROM display_capture) AS rows,
    (SELECT count(DISTINCT seq) FROM display_capture) AS distinct_seq,
    (SELECT count(*) FROM (SELECT DISTINCT eventType, uid, "timestamp", ip, impressionId FROM display_capture)) AS events,
    (SELECT count(*) FILTER (WHERE uid IS NULL) FROM display_capture) AS null_uid,
    (SELECT count(*) FILTER (WHERE ip IS NULL) FROM display_capture) AS null_ip,
    (SELECT count(*) FILTER (WHERE impressionId IS NULL) FROM display_capture) AS null_impression,
    (SELECT count(*) FILTER (WHERE eventType IS NULL OR eventType <> 'display') FROM display_capture) AS bad_event_type,
    (SELECT count(*) FILTER (WHERE ip IS NOT NULL AND NOT (
        regexp_full_match(ip, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
        AND list_bool_and(list_transform(string_split(ip, '.'), lambda x: coalesce(TRY_CAST(x AS BIGINT) <= 255, FALSE)))))
     FROM display_capture) AS non_ipv4,
    (SELECT count(*) FILTER (WHERE uid IS NOT NULL AND length(uid) NOT IN (36, 38)) FROM display_capture) AS odd_uid,
    (SELECT count(*) FROM (SELECT 'display' AS role, seq, eventType, uid, "timestamp", ip, impressionId, watermark, window_end FROM (
  SELECT *, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
         "timestamp" - "timestamp" % 60 + 60 AS window_end
  FROM display_capture) WHERE watermark >= window_end)) AS late_rows
) q, LATERAL (VALUES
  ('rows', q.rows), ('distinct_seq', q.distinct_seq), ('replayed_rows', q.rows - q.distinct_seq),
  ('repeated_events', q.rows - q.events), ('null_uid', q.null_uid), ('null_ip', q.null_ip),
  ('null_impression', q.null_impression), ('bad_event_type', q.bad_event_type), ('non_ipv4', q.non_ipv4),
  ('odd_uid', q.odd_uid), ('late_rows', q.late_rows)) m(metric, value)
