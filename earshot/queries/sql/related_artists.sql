-- uses: catalog_plays
WITH audiences AS (
    SELECT artist_id, listener_id, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (SELECT DISTINCT artist_id, listener_id FROM catalog_plays WHERE artist_id IS NOT NULL)
), pairs AS (
    SELECT a.artist_id, b.artist_id AS related_id, count(*) AS shared_listeners,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.listener_id = b.listener_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT artist_id,
       (row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, related_id))::INT
           AS related_rank,
       related_id, shared_listeners, similarity
FROM pairs
QUALIFY related_rank <= 10
