WITH cells AS (
    SELECT unnest(['category', 'poster_name', 'is_image_or_video']) AS field_name,
           unnest([category, poster_name, is_image_or_video]) AS spelling
    FROM archived_events
),
counts AS (
    SELECT field_name, spelling, count(*) AS n_events
    FROM cells
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT *, first_value(spelling) OVER alike AS usual_spelling,
       first_value(n_events) OVER alike AS n_usual_events
FROM counts
WINDOW alike AS (
    PARTITION BY field_name, lower(trim(spelling, ' ')) ORDER BY n_events DESC, spelling
)
QUALIFY spelling != usual_spelling
