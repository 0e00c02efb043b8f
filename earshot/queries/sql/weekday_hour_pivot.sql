-- uses: weekday_hour_minutes
SELECT listener_id, weekday_order, weekday_name,
       max(minutes) FILTER (hour = 0) AS h00, max(minutes) FILTER (hour = 1) AS h01,
       max(minutes) FILTER (hour = 2) AS h02, max(minutes) FILTER (hour = 3) AS h03,
       max(minutes) FILTER (hour = 4) AS h04, max(minutes) FILTER (hour = 5) AS h05,
       max(minutes) FILTER (hour = 6) AS h06, max(minutes) FILTER (hour = 7) AS h07,
       max(minutes) FILTER (hour = 8) AS h08, max(minutes) FILTER (hour = 9) AS h09,
       max(minutes) FILTER (hour = 10) AS h10, max(minutes) FILTER (hour = 11) AS h11,
       max(minutes) FILTER (hour = 12) AS h12, max(minutes) FILTER (hour = 13) AS h13,
       max(minutes) FILTER (hour = 14) AS h14, max(minutes) FILTER (hour = 15) AS h15,
       max(minutes) FILTER (hour = 16) AS h16, max(minutes) FILTER (hour = 17) AS h17,
       max(minutes) FILTER (hour = 18) AS h18, max(minutes) FILTER (hour = 19) AS h19,
       max(minutes) FILTER (hour = 20) AS h20, max(minutes) FILTER (hour = 21) AS h21,
       max(minutes) FILTER (hour = 22) AS h22, max(minutes) FILTER (hour = 23) AS h23
FROM weekday_hour_minutes
GROUP BY ALL
