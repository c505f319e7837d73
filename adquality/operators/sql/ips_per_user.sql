WITH ipu AS (SELECT uid, count(ip) AS n_ip_rows, count(DISTINCT ip) AS n_distinct_ips
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid)
SELECT * FROM ipu
