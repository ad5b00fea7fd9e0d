-- uses: feed_records
SELECT source_file, id, customer_id, created_at, verdict FROM feed_records
