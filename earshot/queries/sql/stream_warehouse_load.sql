-- uses: export_records as records, monthly_listening
SELECT * FROM monthly_listening
