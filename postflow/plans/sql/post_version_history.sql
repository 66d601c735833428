WITH compared AS (
    SELECT *, [title, description, category, tag_list] AS content,
           content IS DISTINCT FROM lag(content) OVER in_order AS opens
    FROM archived_events
    WINDOW in_order AS (PARTITION BY unique_id ORDER BY event_order)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY unique_id ORDER BY event_order) AS number
    FROM compared
)
SELECT unique_id, number::INTEGER AS version, title, description, category, tag_list,
       min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY unique_id ORDER BY number) AS valid_to,
       count(*) AS n_events
FROM numbered
GROUP BY unique_id, number, title, description, category, tag_list
