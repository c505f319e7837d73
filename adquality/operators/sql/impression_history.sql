WITH seen AS (
  SELECT uid, impressionId, 1 AS display, timestamp FROM display_capture
  UNION ALL
  SELECT uid, impressionId, 0, timestamp FROM click_capture
), counted AS (
  SELECT uid, impressionId, count(*) FILTER (display = 1) AS n_displays, count(*) FILTER (display = 0) AS n_clicks,
    min(timestamp) FILTER (display = 1) AS first_display, min(timestamp) FILTER (display = 0) AS first_click
  FROM seen WHERE uid IS NOT NULL AND impressionId IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN n_clicks = 0 THEN 'unclicked' WHEN n_displays = 0 THEN 'unshown'
  WHEN first_click < first_display THEN 'clicked_first' ELSE 'clicked' END AS outcome
FROM counted
