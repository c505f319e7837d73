SELECT 'click' AS role, seq, eventType, uid, "timestamp", ip, impressionId, watermark, window_end FROM (
  SELECT *, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
         "timestamp" - "timestamp" % 60 + 60 AS window_end
  FROM click_capture) WHERE watermark >= window_end
UNION ALL
SELECT 'display' AS role, seq, eventType, uid, "timestamp", ip, impressionId, watermark, window_end FROM (
  SELECT *, max("timestamp") OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
         "timestamp" - "timestamp" % 60 + 60 AS window_end
  FROM display_capture) WHERE watermark >= window_end
