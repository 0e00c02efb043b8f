-- uses: played_tracks
WITH years AS (
    SELECT listener_id, year(played_at)::INT AS calendar_year, count(*) AS play_count,
           avg(valence) AS mean_valence, avg(energy) AS mean_energy
    FROM music_plays JOIN played_tracks USING (track_id)
    GROUP BY ALL
)
SELECT y.*, y.mean_valence - b.mean_valence AS valence_change,
       y.mean_energy - b.mean_energy AS energy_change
FROM years y
LEFT JOIN years b ON b.listener_id = y.listener_id AND b.calendar_year = y.calendar_year - 1
