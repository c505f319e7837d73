WITH cpi AS (SELECT ip, count(*) AS n_clicks, count(DISTINCT uid) AS n_distinct_uids
        FROM click_capture WHERE ip IS NOT NULL GROUP BY ip)
SELECT * FROM cpi
