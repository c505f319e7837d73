WITH c AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks
       FROM click_capture WHERE uid IS NOT NULL GROUP BY ALL),
d AS (SELECT uid, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays
       FROM display_capture WHERE uid IS NOT NULL GROUP BY ALL)
SELECT uid, window_start, clicks, displays, CAST(clicks AS DOUBLE) / displays AS ctr FROM c JOIN d USING (uid, window_start)
