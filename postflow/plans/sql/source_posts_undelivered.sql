SELECT unique_id, count(*) AS n_source_rows, min(index) AS first_index,
       bool_or((category || index || title || description || poster_name || follower_count
                || tag_list || is_image_or_video || image_src || downloaded || save_location)
               IS NOT NULL) AS sendable
FROM source_posts
ANTI JOIN raw_rows USING (unique_id)
ANTI JOIN records USING (unique_id)
WHERE unique_id IS NOT NULL
GROUP BY unique_id
