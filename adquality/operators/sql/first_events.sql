SELECT seq, eventType, uid, "timestamp", ip, impressionId FROM click_capture ORDER BY seq LIMIT 5
