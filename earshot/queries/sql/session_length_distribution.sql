-- uses: listening_sessions
SELECT greatest(ms_played, 0) // 300000 * 5 AS from_minutes, count(*) AS sessions,
       sum(play_count)::BIGINT AS play_count, count(*) / sum(count(*)) OVER () AS session_share
FROM listening_sessions
GROUP BY from_minutes
