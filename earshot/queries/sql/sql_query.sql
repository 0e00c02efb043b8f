-- uses: genre_plays, dim_album
SELECT calendar_year, genre AS genre_name, album_release_year // 10 * 10 AS release_decade,
       count(*) AS play_count, sum(ms)::BIGINT AS ms_played
FROM genre_plays LEFT JOIN dim_album USING (album_id)
WHERE played_at::DATE BETWEEN '2022-01-01' AND '2024-12-31' AND genre <> 'unknown'
GROUP BY ALL
