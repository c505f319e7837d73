WITH blocked AS (SELECT DISTINCT ip FROM ip_blocklist WHERE ip IS NOT NULL), passed AS (SELECT * FROM click_capture c WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.ip = c.ip)),
ev AS (SELECT * FROM passed WHERE uid IS NOT NULL),
per_sec AS (SELECT uid, "timestamp" AS t, count(*) AS n FROM ev GROUP BY ALL),
starts AS (SELECT DISTINCT uid, t - k AS s FROM per_sec, range(0, 5) r(k)),
wins AS (SELECT s.uid, s.s, sum(p.n) AS n FROM starts s JOIN per_sec p ON p.uid = s.uid AND p.t BETWEEN s.s AND s.s + 4
         GROUP BY s.uid, s.s HAVING sum(p.n) >= 3)
SELECT seq, eventType, uid, "timestamp", ip, impressionId FROM ev e WHERE EXISTS (SELECT 1 FROM wins w WHERE w.uid = e.uid AND e."timestamp" BETWEEN w.s AND w.s + 4)
