WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL), passed AS (SELECT * FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
sizes AS (SELECT * FROM (VALUES (2), (5), (10)) t(window_seconds)),
limits AS (SELECT range AS min_clicks FROM range(2, 11)),
groups AS (SELECT window_seconds, uid, "timestamp" - "timestamp" % window_seconds AS w, count(*) AS n
           FROM passed, sizes WHERE uid IS NOT NULL GROUP BY ALL)
SELECT CAST(s.window_seconds AS BIGINT) AS window_seconds, CAST(l.min_clicks AS BIGINT) AS min_clicks,
       count(g.n) AS n_groups, count(DISTINCT g.uid) AS n_users, CAST(coalesce(sum(g.n), 0) AS BIGINT) AS n_clicks
FROM sizes s CROSS JOIN limits l LEFT JOIN groups g ON g.window_seconds = s.window_seconds AND g.n >= l.min_clicks
GROUP BY s.window_seconds, l.min_clicks
