WITH active AS (
    SELECT poster_name, ingested_at,
           date_trunc('month', min(ingested_at) OVER (PARTITION BY poster_name))::DATE AS cohort_month
    FROM archived_events
    WHERE poster_name IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, ingested_at)::INTEGER AS months_since,
       count(DISTINCT poster_name) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM active
JOIN (SELECT cohort_month, count(DISTINCT poster_name) AS cohort_size FROM active GROUP BY ALL)
    USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
