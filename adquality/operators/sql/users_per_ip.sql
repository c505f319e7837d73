WITH t AS (SELECT ip, uid, TRUE AS is_click FROM click_capture UNION ALL SELECT ip, uid, FALSE FROM display_capture)
SELECT ip, count(DISTINCT uid) AS n_users, count(*) FILTER (WHERE is_click) AS n_clicks,
       count(*) FILTER (WHERE NOT is_click) AS n_displays, count(DISTINCT uid) > 254 AS over_lan_limit
FROM t WHERE ip IS NOT NULL GROUP BY ip
