WITH c AS (SELECT ip, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks
       FROM click_capture WHERE ip IS NOT NULL GROUP BY ALL),
d AS (SELECT ip, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays
       FROM display_capture WHERE ip IS NOT NULL GROUP BY ALL)
SELECT ip, window_start, clicks, displays, CAST(clicks AS DOUBLE) / displays AS ctr FROM c JOIN d USING (ip, window_start)
