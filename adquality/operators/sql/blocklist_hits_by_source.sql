WITH t AS (SELECT ip, TRUE AS is_click FROM click_capture UNION ALL SELECT ip, FALSE FROM display_capture),
per_ip AS (SELECT ip, count(*) FILTER (WHERE is_click) AS clicks, count(*) FILTER (WHERE NOT is_click) AS displays
           FROM t WHERE ip IS NOT NULL GROUP BY ip),
listed AS (SELECT DISTINCT source, ip FROM ip_blocklist WHERE ip IS NOT NULL)
SELECT l.source, count(*) AS n_addresses, count(p.clicks) AS n_seen,
       CAST(coalesce(sum(p.clicks), 0) AS BIGINT) AS clicks, CAST(coalesce(sum(p.displays), 0) AS BIGINT) AS displays
FROM listed l LEFT JOIN per_ip p USING (ip) GROUP BY l.source
