WITH documents AS (
    SELECT *, CASE right(follower_text, 1)
                  WHEN 'k' THEN replace(follower_text, 'k', '000')
                  WHEN 'M' THEN replace(follower_text, 'M', '000000')
              END AS expanded
    FROM cleaned
    WHERE origin = 'store'
)
SELECT unique_id, index_id, title, category, description,
       CASE WHEN regexp_full_match(expanded, '[ \t\n\v\f\r]*[+-]?[0-9]*\.?[0-9]+')
            THEN try_cast(trunc(expanded::DOUBLE) AS INTEGER)::BIGINT END AS follower_count,
       tag_list, is_image_or_video, image_src, downloaded, save_location
FROM documents
