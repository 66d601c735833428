WITH RECURSIVE
uses AS (
    SELECT DISTINCT poster_name, image_src FROM archived_events WHERE poster_name IS NOT NULL
),
reachable AS (
    SELECT poster_name, poster_name AS other FROM uses
    UNION
    SELECT r.poster_name, b.poster_name
    FROM reachable r
    JOIN uses a ON a.poster_name = r.other AND a.image_src != ''
    JOIN uses b ON b.image_src = a.image_src
)
SELECT poster_name, min(other) AS network, count(*) AS network_size
FROM reachable
GROUP BY poster_name
