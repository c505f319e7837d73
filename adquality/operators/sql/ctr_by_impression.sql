WITH c AS (SELECT impressionId, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS clicks
       FROM click_capture WHERE impressionId IS NOT NULL GROUP BY ALL),
d AS (SELECT impressionId, "timestamp" - "timestamp" % 60 AS window_start, count(*) AS displays
       FROM display_capture WHERE impressionId IS NOT NULL GROUP BY ALL)
SELECT impressionId, window_start, clicks, displays, CAST(clicks AS DOUBLE) / displays AS ctr
FROM c JOIN d USING (impressionId, window_start)
