SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, tag))::INTEGER AS rank,
       tag, count(*) AS n_posts, count(DISTINCT poster_name) AS n_profiles
FROM post_tags
WHERE category IS NOT NULL
GROUP BY category, tag
QUALIFY rank <= 10
