SELECT 'click' AS role, min(seq) AS seq, eventType, uid, "timestamp", ip, impressionId FROM click_capture GROUP BY ALL
UNION ALL
SELECT 'display', min(seq), eventType, uid, "timestamp", ip, impressionId FROM display_capture GROUP BY ALL
