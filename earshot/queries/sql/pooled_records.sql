SELECT * REPLACE (0 AS listener_id) FROM play_history
