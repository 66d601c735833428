SELECT ['both', 'category', 'media', 'total'][grouping(category, is_image_or_video) + 1] AS level,
       category, is_image_or_video, count(*) AS n_posts, count(DISTINCT poster_name) AS n_profiles,
       count(*) FILTER (downloaded = 1) AS n_downloaded, n_downloaded / n_posts AS download_rate
FROM archived_posts
GROUP BY CUBE (category, is_image_or_video)
HAVING count(*) > 0
