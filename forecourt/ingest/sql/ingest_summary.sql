-- uses: ingest_dry_run
SELECT total_files, total_rows, false AS dry_run FROM ingest_dry_run
