WITH pairs AS (
  SELECT c.seq, c.eventType, c.uid, c."timestamp", c.ip, c.impressionId, c."timestamp" - c."timestamp" % 5 AS window_start,
         d.seq AS display_seq, d."timestamp" AS display_timestamp, d.ip AS display_ip
  FROM click_capture c JOIN display_capture d
    ON c.uid = d.uid AND c.impressionId = d.impressionId
   AND c."timestamp" - c."timestamp" % 5 = d."timestamp" - d."timestamp" % 5)
SELECT uid, impressionId, window_start, seq AS click_seq, "timestamp" AS click_timestamp, ip AS click_ip,
       display_seq, display_timestamp, display_ip FROM pairs
