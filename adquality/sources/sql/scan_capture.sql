SELECT 'click' AS role, seq, eventType, uid, "timestamp", ip, impressionId, to_timestamp("timestamp") AS event_time FROM click_capture
UNION ALL
SELECT 'display' AS role, seq, eventType, uid, "timestamp", ip, impressionId, to_timestamp("timestamp") AS event_time FROM display_capture
