SELECT category, count(*) AS n_posts, count(follower_count) AS n_with_followers,
       sum(follower_count)::DECIMAL(38, 0) AS sum_followers, min(follower_count) AS min_followers,
       max(follower_count) AS max_followers, avg(follower_count) AS avg_followers
FROM archived_posts
GROUP BY category
