-- arg_max passes over rows in which its first argument is null.
WITH repaired AS (
    SELECT unique_id,
           arg_max(title, event_order) AS title,
           arg_max(description, event_order) AS description,
           arg_max(poster_name, event_order) AS poster_name,
           arg_max(follower_count, event_order) AS follower_count,
           arg_max(tag_list, event_order) AS tag_list,
           arg_max(image_src, event_order) AS image_src
    FROM archived_events
    GROUP BY unique_id
)
SELECT r.*,
       (list_count([r.title, r.description, r.poster_name, r.follower_count::TEXT, r.tag_list,
                    r.image_src])
        - list_count([p.title, p.description, p.poster_name, p.follower_count::TEXT, p.tag_list,
                      p.image_src]))::INTEGER AS n_repaired
FROM repaired r
JOIN archived_posts p USING (unique_id)
