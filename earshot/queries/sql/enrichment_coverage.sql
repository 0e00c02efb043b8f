-- uses: genre_plays
SELECT calendar_year, count(*) AS play_count, count(p.lookup_key) AS with_catalog,
       count(artist_id) AS with_artist, count(features) AS with_features,
       count(*) FILTER (genre_source = 'track') AS genre_from_track,
       count(*) FILTER (genre_source = 'artist') AS genre_from_artist,
       count(*) FILTER (genre_source = 'none') AS genre_unknown
FROM genre_plays p LEFT JOIN feature_cache f ON f.lookup_key = track_id
GROUP BY calendar_year
