WITH ipu AS (SELECT uid, count(ip) AS n_ip_rows, count(DISTINCT ip) AS n_distinct_ips
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid), cpi AS (SELECT ip, count(*) AS n_clicks, count(DISTINCT uid) AS n_distinct_uids
        FROM click_capture WHERE ip IS NOT NULL GROUP BY ip), cpu AS (SELECT uid, count(*) AS n_clicks, count(DISTINCT impressionId) AS n_distinct_impressions
        FROM click_capture WHERE uid IS NOT NULL GROUP BY uid)
SELECT 'ips_per_user' AS series, count(n_ip_rows) AS n, avg(n_ip_rows) AS mean, stddev_samp(n_ip_rows) AS stddev,
       CAST(min(n_ip_rows) AS DOUBLE) AS min, quantile_cont(n_ip_rows, 0.25) AS p25, quantile_cont(n_ip_rows, 0.5) AS p50,
       quantile_cont(n_ip_rows, 0.75) AS p75, CAST(max(n_ip_rows) AS DOUBLE) AS max FROM ipu
UNION ALL SELECT 'clicks_per_ip' AS series, count(n_clicks) AS n, avg(n_clicks) AS mean, stddev_samp(n_clicks) AS stddev,
       CAST(min(n_clicks) AS DOUBLE) AS min, quantile_cont(n_clicks, 0.25) AS p25, quantile_cont(n_clicks, 0.5) AS p50,
       quantile_cont(n_clicks, 0.75) AS p75, CAST(max(n_clicks) AS DOUBLE) AS max FROM cpi
UNION ALL SELECT 'clicks_per_user' AS series, count(n_clicks) AS n, avg(n_clicks) AS mean, stddev_samp(n_clicks) AS stddev,
       CAST(min(n_clicks) AS DOUBLE) AS min, quantile_cont(n_clicks, 0.25) AS p25, quantile_cont(n_clicks, 0.5) AS p50,
       quantile_cont(n_clicks, 0.75) AS p75, CAST(max(n_clicks) AS DOUBLE) AS max FROM cpu
