SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks
FROM click_capture WHERE uid IS NOT NULL GROUP BY ALL
