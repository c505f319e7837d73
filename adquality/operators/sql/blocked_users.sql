WITH cpu AS (SELECT uid, count(*) AS n_clicks, count(DISTINCT impressionId) AS n_distinct_impressions
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid)
SELECT seq, eventType, uid, "timestamp", ip, impressionId FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM cpu WHERE cpu.uid = c.uid AND cpu.n_clicks > 50)
