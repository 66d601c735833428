WITH fields (place, field, other_name, placeholder) AS (
    VALUES (1, 'category', NULL, NULL), (2, 'index', 'index_id', NULL), (3, 'unique_id', NULL, NULL),
           (4, 'title', NULL, 'No Title Data Available'),
           (5, 'description', NULL, 'No description available'),
           (6, 'poster_name', NULL, 'User Info Error'), (7, 'follower_count', NULL, 'User Info Error'),
           (8, 'tag_list', NULL, 'N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e'),
           (9, 'is_image_or_video', 'image_or_video', NULL), (10, 'image_src', NULL, 'Image src error.'),
           (11, 'downloaded', NULL, NULL), (12, 'save_location', NULL, NULL)
),
chosen AS (
    SELECT request_id, place, field, parsed -> field AS own,
           list_filter(json_keys(parsed), lambda key: lower(key) = field) AS alike,
           coalesce(own, parsed -> other_name, if(len(alike) = 1, parsed -> alike[1], NULL)) AS found,
           if(coalesce(json_type(found), 'NULL') = 'NULL', to_json(placeholder), found) AS v
    FROM requests, fields
    WHERE NOT valid AND NOT malformed
),
mended AS (
    SELECT request_id, list(text ORDER BY place) AS texts,
           list(field ORDER BY place) FILTER (text IS NOT NULL AND v IS DISTINCT FROM own) AS gained,
           list(field ORDER BY place) FILTER (text IS NULL) AS failing
    FROM (
        SELECT *, CASE
            WHEN json_type(v) IN ('ARRAY', 'OBJECT') THEN NULL
            WHEN field NOT IN ('index', 'downloaded') THEN v ->> '$'
            WHEN json_type(v) = 'BOOLEAN' THEN ((v ->> '$') = 'true')::BIGINT::VARCHAR
            WHEN json_type(v) = 'DOUBLE' THEN try_cast(trunc((v ->> '$')::DOUBLE) AS BIGINT)::VARCHAR
            WHEN regexp_full_match(v ->> '$', '[+-]?[0-9]+') THEN try_cast(v ->> '$' AS BIGINT)::VARCHAR
        END AS text
        FROM chosen
    )
    GROUP BY request_id
)
SELECT request_id, outcome, coalesce(gained, []) AS mended_fields,
       coalesce(failing, []) AS failing_fields, t[1] AS category, t[2]::BIGINT AS index,
       t[3] AS unique_id, t[4] AS title, t[5] AS description, t[6] AS poster_name,
       t[7] AS follower_count, t[8] AS tag_list, t[9] AS is_image_or_video, t[10] AS image_src,
       t[11]::BIGINT AS downloaded, t[12] AS save_location
FROM (
    SELECT request_id, gained, failing, if(failing IS NULL, texts, NULL) AS t,
           CASE WHEN malformed THEN 'malformed' WHEN failing IS NULL THEN 'published'
                ELSE 'rejected' END AS outcome
    FROM requests LEFT JOIN mended USING (request_id)
    WHERE NOT valid
)
