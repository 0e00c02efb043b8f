-- uses: enrich_from_caches, music_plays
-- Casting through text rounds a value as it is written in decimal.
SELECT * REPLACE (
       try_cast(danceability::VARCHAR AS DECIMAL(6, 4)) AS danceability,
       try_cast(energy::VARCHAR AS DECIMAL(6, 4)) AS energy,
       try_cast(valence::VARCHAR AS DECIMAL(6, 4)) AS valence,
       try_cast(tempo::VARCHAR AS DECIMAL(6, 2)) AS tempo,
       try_cast(loudness::VARCHAR AS DECIMAL(6, 2)) AS loudness,
       try_cast(acousticness::VARCHAR AS DECIMAL(6, 4)) AS acousticness,
       try_cast(instrumentalness::VARCHAR AS DECIMAL(6, 4)) AS instrumentalness,
       try_cast(speechiness::VARCHAR AS DECIMAL(6, 4)) AS speechiness,
       try_cast(liveness::VARCHAR AS DECIMAL(6, 4)) AS liveness
)
FROM enrich_from_caches SEMI JOIN music_plays USING (track_id)
