-- uses: feed_files, feed_records, feed_versions
SELECT source_file, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, missing,
       (SELECT count(*) FROM feed_versions kept WHERE kept.source_file = checked.source_file AND reason IS NULL)
           AS row_count
FROM (
    SELECT source_file, missing,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN source_file IN (SELECT source_file FROM feed_records WHERE verdict = 'fractional_id')
                    THEN 'fractional_id'
                WHEN source_file IN (
                    SELECT source_file FROM feed_versions
                    WHERE length(address) > 255 OR length(city) > 100 OR length(province) > 100
                ) THEN 'too_long'
           END AS reason
    FROM feed_files
) checked
