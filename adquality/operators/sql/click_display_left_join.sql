WITH lj AS (
  SELECT c.seq, c.eventType, c.uid, c."timestamp", c.ip, c.impressionId, d.seq AS display_seq, d."timestamp" AS timestamp_display, d.ip AS ip_display
  FROM click_capture c LEFT JOIN display_capture d ON c.uid = d.uid AND c.impressionId = d.impressionId)
SELECT * FROM lj
