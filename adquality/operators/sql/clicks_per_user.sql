WITH cpu AS (SELECT uid, count(*) AS n_clicks, count(DISTINCT impressionId) AS n_distinct_impressions
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid)
SELECT * FROM cpu
