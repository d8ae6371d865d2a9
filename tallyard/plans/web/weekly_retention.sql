WITH visits AS (
    SELECT *, min(seen) OVER (PARTITION BY visitor_id) AS cohort_week
    FROM (SELECT DISTINCT visitor_id, date_trunc('week', received_at)::DATE AS seen FROM web_hits)
    WHERE visitor_id IS NOT NULL
), grid AS (
    SELECT cohort_week, count(DISTINCT visitor_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(seen) FROM visits) - cohort_week) // 7))::INT AS week_no
    FROM visits
    GROUP BY cohort_week
)
SELECT grid.cohort_week, week_no, cohort_size, count(visitor_id) AS active_visitors,
       count(visitor_id) / cohort_size AS retention
FROM grid
LEFT JOIN visits ON visits.cohort_week = grid.cohort_week AND seen = grid.cohort_week + 7 * week_no
GROUP BY grid.cohort_week, week_no, cohort_size
