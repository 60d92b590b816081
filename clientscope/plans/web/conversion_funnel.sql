-- Every series of the first k steps within 24 hours, by plain joins of a user's events.
WITH e AS (
    SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
), s1 AS (SELECT user_id, ts AS start, ts FROM e WHERE event_type = 'signup'),
s2 AS (SELECT DISTINCT e.user_id, start, e.ts FROM s1 JOIN e ON e.user_id = s1.user_id AND event_type = 'view' AND e.ts > s1.ts AND e.ts <= start + INTERVAL 24 HOUR),
s3 AS (SELECT DISTINCT e.user_id, start, e.ts FROM s2 JOIN e ON e.user_id = s2.user_id AND event_type = 'click' AND e.ts > s2.ts AND e.ts <= start + INTERVAL 24 HOUR),
s4 AS (SELECT DISTINCT e.user_id, start, e.ts FROM s3 JOIN e ON e.user_id = s3.user_id AND event_type = 'purchase' AND e.ts > s3.ts AND e.ts <= start + INTERVAL 24 HOUR),
ends AS (
    SELECT DISTINCT user_id, 0 AS k, CAST(NULL AS TIMESTAMP) AS ts FROM events WHERE user_id IS NOT NULL
    UNION ALL SELECT user_id, 1, ts FROM s1 UNION ALL SELECT user_id, 2, ts FROM s2
    UNION ALL SELECT user_id, 3, ts FROM s3 UNION ALL SELECT user_id, 4, ts FROM s4
)
SELECT user_id, CAST(k AS INTEGER) AS n_steps, min(ts) AS completed_at
FROM ends GROUP BY user_id, k
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY k DESC) = 1
