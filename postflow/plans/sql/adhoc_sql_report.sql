SELECT category, count(*) AS n_large,
       count(*) FILTER (is_image_or_video = 'video') AS n_matching,
       count(DISTINCT poster_name) FILTER (is_image_or_video = 'video') AS n_profiles,
       n_matching / n_large AS matching_share
FROM archived_posts
WHERE category IS NOT NULL AND follower_count >= 10000
GROUP BY category
