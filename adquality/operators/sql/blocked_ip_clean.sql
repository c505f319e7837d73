WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL)
SELECT seq, eventType, uid, "timestamp", ip, impressionId FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)
