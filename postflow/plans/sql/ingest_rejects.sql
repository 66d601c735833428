SELECT request_id, received_at, if(malformed, 'malformed', 'bad_fields') AS reason,
       list_filter(
           [if(category IS NULL, 'category', NULL), if(index IS NULL, 'index', NULL),
            if(unique_id IS NULL, 'unique_id', NULL), if(title IS NULL, 'title', NULL),
            if(description IS NULL, 'description', NULL),
            if(poster_name IS NULL, 'poster_name', NULL),
            if(follower_count IS NULL, 'follower_count', NULL),
            if(tag_list IS NULL, 'tag_list', NULL),
            if(is_image_or_video IS NULL, 'is_image_or_video', NULL),
            if(image_src IS NULL, 'image_src', NULL), if(downloaded IS NULL, 'downloaded', NULL),
            if(save_location IS NULL, 'save_location', NULL)],
           lambda name: name IS NOT NULL AND NOT malformed
       ) AS failing_fields,
       body
FROM requests
WHERE NOT valid
