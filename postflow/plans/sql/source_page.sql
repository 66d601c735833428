SELECT row_number() OVER (
           ORDER BY index, unique_id, category, title, description, poster_name, follower_count,
                    tag_list, is_image_or_video, image_src, downloaded, save_location
       ) - 1 AS position,
       *
FROM source_posts
QUALIFY position - (count(*) OVER ()) // 2 BETWEEN 0 AND 499
