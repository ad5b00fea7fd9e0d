-- uses: feed_versions, file_outcomes
SELECT * REPLACE (time_bucket(INTERVAL 1 MILLISECOND, created_at + INTERVAL 500 MICROSECONDS) AS created_at)
FROM feed_versions
WHERE source_file IN (SELECT source_file FROM file_outcomes WHERE status = 'accepted')
