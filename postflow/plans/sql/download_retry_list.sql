SELECT image_src, count(*) OVER image AS n_waiting, unique_id, save_location,
       ingested_at AS waiting_since
FROM archived_posts
ANTI JOIN (SELECT image_src FROM archived_posts WHERE downloaded = 1) USING (image_src)
WHERE image_src != '' AND downloaded = 0
WINDOW image AS (PARTITION BY image_src)
QUALIFY row_number() OVER (image ORDER BY event_order) = 1
