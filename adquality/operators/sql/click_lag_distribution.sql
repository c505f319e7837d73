WITH lags AS (
  SELECT c."timestamp" - d."timestamp" AS lag
  FROM click_capture c JOIN display_capture d ON c.uid = d.uid AND c.impressionId = d.impressionId)
SELECT count(*) AS n_pairs, count(*) FILTER (WHERE lag < 0) AS n_negative, count(*) FILTER (WHERE lag < -2) AS n_early,
       CAST(min(lag) AS DOUBLE) AS min_lag,
       quantile_cont(lag, 0.01) AS p01, quantile_cont(lag, 0.25) AS p25, quantile_cont(lag, 0.5) AS p50,
       quantile_cont(lag, 0.75) AS p75, quantile_cont(lag, 0.99) AS p99, CAST(max(lag) AS DOUBLE) AS max_lag
FROM lags
