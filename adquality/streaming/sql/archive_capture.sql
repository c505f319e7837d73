SELECT topic, "partition", "offset", "timestamp" AS broker_time, decode(value) AS line
FROM (SELECT DISTINCT * FROM ad_topic_records)
