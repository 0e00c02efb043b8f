-- uses: readable_feature_replies
SELECT reply_id,
       string_split(item ->> 'href', '/')[-1] AS track_id,
       list_contains(requested_ids, track_id) AS requested,
       (item ->> 'danceability')::DOUBLE AS danceability,
       (item ->> 'energy')::DOUBLE AS energy,
       (item ->> 'valence')::DOUBLE AS valence,
       (item ->> 'tempo')::DOUBLE AS tempo,
       (item ->> 'loudness')::DOUBLE AS loudness,
       (item ->> 'acousticness')::DOUBLE AS acousticness,
       (item ->> 'instrumentalness')::DOUBLE AS instrumentalness,
       (item ->> 'speechiness')::DOUBLE AS speechiness,
       (item ->> 'liveness')::DOUBLE AS liveness,
       (item ->> 'key')::INT AS key,
       (item ->> 'mode')::INT AS mode
FROM (
    SELECT reply_id, requested_ids, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM readable_feature_replies
)
WHERE track_id <> ''
QUALIFY place = max(place) OVER (PARTITION BY reply_id, track_id)
