-- uses: enrich_from_caches
SELECT * REPLACE (
       nullif(track_id, '') AS track_id,
       nullif(track_uri, '') AS track_uri,
       nullif(track_name, '') AS track_name,
       nullif(artist_id, '') AS artist_id,
       nullif(artist_name, '') AS artist_name,
       nullif(album_id, '') AS album_id,
       nullif(album_name, '') AS album_name,
       nullif(album_release_date, '') AS album_release_date,
       nullif(album_type, '') AS album_type,
       CASE WHEN NOT isnan(danceability) THEN danceability END AS danceability,
       CASE WHEN NOT isnan(energy) THEN energy END AS energy,
       CASE WHEN NOT isnan(valence) THEN valence END AS valence,
       CASE WHEN NOT isnan(tempo) THEN tempo END AS tempo,
       CASE WHEN NOT isnan(loudness) THEN loudness END AS loudness,
       CASE WHEN NOT isnan(acousticness) THEN acousticness END AS acousticness,
       CASE WHEN NOT isnan(instrumentalness) THEN instrumentalness END AS instrumentalness,
       CASE WHEN NOT isnan(speechiness) THEN speechiness END AS speechiness,
       CASE WHEN NOT isnan(liveness) THEN liveness END AS liveness,
       coalesce([regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                 FOR item IN string_split(nullif(array_to_string(all_artist_names, '|'), ''), '|')],
                []) AS all_artist_names,
       coalesce([regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                 FOR item IN string_split(nullif(array_to_string(track_tags, '|'), ''), '|')],
                []) AS track_tags,
       coalesce([regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
                 FOR item IN string_split(nullif(array_to_string(artist_tags, '|'), ''), '|')],
                []) AS artist_tags
)
FROM enrich_from_caches
