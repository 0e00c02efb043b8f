-- uses: pooled_records as records, chart_points
SELECT * FROM chart_points
