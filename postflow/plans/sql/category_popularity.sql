SELECT period, date_trunc(period, ingested_at)::DATE AS period_start, category, count(*) AS n_posts
FROM (SELECT *, unnest(['year', 'month', 'week', 'day']) AS period FROM archived_posts)
GROUP BY ALL
