-- uses: dim_artist
SELECT listener_id,
       (row_number() OVER (PARTITION BY listener_id ORDER BY sum(ms) DESC, artist_id))::INT
           AS artist_rank,
       artist_id, a.artist_name, sum(ms)::BIGINT AS ms_played, count(*) AS play_count
FROM catalog_plays JOIN dim_artist a USING (artist_id)
GROUP BY listener_id, artist_id, a.artist_name
QUALIFY artist_rank <= 10
