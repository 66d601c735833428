WITH texts AS (
    SELECT follower_text AS text, follower_count AS exact_count, count(*) AS n_events
    FROM archived_events
    WHERE follower_text IS NOT NULL
    GROUP BY ALL
)
SELECT text AS follower_count, n_events,
       CASE WHEN text LIKE '%k' THEN 'k' WHEN text LIKE '%M' THEN 'M' END AS suffix,
       replace(text, suffix, if(suffix = 'k', '000', '000000')) AS expanded,
       CASE WHEN regexp_full_match(expanded, '[ \t\n\v\f\r]*[+-]?[0-9]*\.?[0-9]+')
            THEN try_cast(trunc(expanded::DOUBLE) AS INTEGER) END AS legacy_count,
       exact_count, legacy_count IS DISTINCT FROM exact_count AS differs
FROM texts
