WITH daily AS (
    SELECT category, ingested_at::DATE AS ingest_date, count(*) AS n_events
    FROM archived_events
    WHERE category IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT coalesce(sum(b.n_events), 0)
               FROM daily b
               WHERE b.category = d.category AND d.ingest_date - b.ingest_date BETWEEN 1 AND 28
              ) AS n_before
    FROM daily d
)
SELECT category, ingest_date, n_events, n_before / 28 AS baseline
FROM compared
WHERE n_events >= 5 AND 28 * n_events > 3 * n_before
  AND ingest_date - (SELECT min(ingested_at)::DATE FROM raw_rows) >= 28
