SELECT member.key AS field_name,
       CASE WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type) END AS json_type,
       count(*) AS n_messages, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
       (json_type = 'number' AND field_name IN ('index', 'downloaded'))
       OR (json_type = 'string' AND field_name IN (
           'category', 'unique_id', 'title', 'description', 'poster_name', 'follower_count',
           'tag_list', 'is_image_or_video', 'image_src', 'save_location')) AS expected
FROM records, LATERAL json_each(parsed) member
GROUP BY field_name, json_type
