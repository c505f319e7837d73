SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays
FROM display_capture WHERE uid IS NOT NULL GROUP BY ALL
