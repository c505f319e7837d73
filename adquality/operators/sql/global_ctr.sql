WITH g AS (SELECT (SELECT count(*) FROM click_capture) AS clicks, (SELECT count(*) FROM display_capture) AS displays)
SELECT clicks, displays, CASE WHEN displays > 0 THEN CAST(clicks AS DOUBLE) / displays END AS ctr FROM g
