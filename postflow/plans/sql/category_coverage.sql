SELECT category, count(*) AS n_source_posts, count(*) FILTER (in_store) AS n_in_store,
       count(*) FILTER (n_records > 0) AS n_on_topic,
       count(*) FILTER (in_store AND n_records > 0) AS n_in_both,
       count(*) FILTER (NOT in_store AND n_records = 0) AS n_in_neither,
       sum(n_records)::BIGINT AS n_topic_events
FROM (
    SELECT category,
           EXISTS (SELECT 1 FROM stored_documents d WHERE d.unique_id = s.unique_id) AS in_store,
           (SELECT count(*) FROM records r WHERE r.unique_id = s.unique_id) AS n_records
    FROM (SELECT DISTINCT category, unique_id FROM source_posts WHERE unique_id IS NOT NULL) s
)
GROUP BY category
