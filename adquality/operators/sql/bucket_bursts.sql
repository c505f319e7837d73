WITH bb AS (SELECT uid, floor("timestamp" / 2)::BIGINT AS bucket, count(*) AS n_clicks
       FROM click_capture WHERE uid IS NOT NULL GROUP BY ALL HAVING count(*) > 2)
SELECT uid, bucket, 2 * bucket AS bucket_start, n_clicks FROM bb
