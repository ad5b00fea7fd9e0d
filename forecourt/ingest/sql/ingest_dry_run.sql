-- uses: file_outcomes
SELECT count(*) AS total_files, coalesce(sum(row_count), 0)::BIGINT AS total_rows, true AS dry_run
FROM file_outcomes
WHERE status = 'accepted'
