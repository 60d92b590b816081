-- Share of churned lines per state; unknown flags are left out of the rate.
WITH flags AS (SELECT state, lower(trim(churn)) AS flag FROM line_usage)
SELECT state,
       count(*) AS n_lines,
       count(*) FILTER (WHERE flag = 'true') AS n_churned,
       count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('true', 'false')) AS n_unknown,
       CASE WHEN count(*) - count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('true', 'false')) > 0
            THEN count(*) FILTER (WHERE flag = 'true')
                 / (count(*) - count(*) FILTER (WHERE flag IS NULL OR flag NOT IN ('true', 'false')))
       END AS churn_rate
FROM flags GROUP BY state
