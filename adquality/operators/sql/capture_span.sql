WITH spans AS (
  SELECT 'click' AS role, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
         max("timestamp") - min("timestamp") AS span_seconds FROM click_capture
  UNION ALL
  SELECT 'display', min("timestamp"), max("timestamp"), max("timestamp") - min("timestamp") FROM display_capture)
SELECT * FROM spans
