-- Sessions of each user: events less than 30 minutes after the one before belong together.
WITH distinct_events AS (
    SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS starts
    FROM distinct_events
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM numbered GROUP BY user_id, session
