-- uses: daily_ingest as inspections, analysis_refresh
SELECT * FROM analysis_refresh
