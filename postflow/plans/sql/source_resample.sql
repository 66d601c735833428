WITH numbered AS (
    SELECT row_number() OVER (
               ORDER BY index, unique_id, category, title, description, poster_name, follower_count,
                        tag_list, is_image_or_video, image_src, downloaded, save_location
           ) - 1 AS position,
           *
    FROM source_posts
),
draws AS (
    SELECT draw, ('0x' || md5('100:' || draw)[:15])::BIGINT % n AS position
    FROM (SELECT n, unnest(range((n + 9) // 10)) AS draw FROM (SELECT count(*) AS n FROM numbered))
)
SELECT * FROM draws JOIN numbered USING (position)
