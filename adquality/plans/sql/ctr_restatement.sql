WITH events AS (
  SELECT *, 1 AS click, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM click_capture
  UNION ALL
  SELECT *, 0, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) FROM display_capture),
counts AS (
  SELECT uid, "timestamp" - "timestamp" % 60 AS window_start,
         CAST(sum(click) AS BIGINT) AS clicks, CAST(sum(1 - click) AS BIGINT) AS displays,
         CAST(coalesce(sum(click) FILTER (in_time), 0) AS BIGINT) AS c, CAST(coalesce(sum(1 - click) FILTER (in_time), 0) AS BIGINT) AS d
  FROM (SELECT *, coalesce(reached < "timestamp" - "timestamp" % 60 + 60, TRUE) AS in_time FROM events)
  WHERE uid IS NOT NULL GROUP BY ALL)
SELECT uid, window_start,
       CASE WHEN c > 0 AND d > 0 THEN c END AS live_clicks, CASE WHEN c > 0 AND d > 0 THEN d END AS live_displays,
       CASE WHEN c > 0 AND d > 0 THEN c / d END AS live_ctr, clicks, displays, clicks / displays AS ctr
FROM counts WHERE clicks > 0 AND displays > 0 AND (c <> clicks OR d <> displays)
