-- uses: feed_files
SELECT source_file,
       nullif(fields[list_position(header, 'id')], '') AS id,
       nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(header, 'address')], '') AS address,
       nullif(fields[list_position(header, 'city')], '') AS city,
       nullif(fields[list_position(header, 'province')], '') AS province,
       nullif(fields[list_position(header, 'created_at')], '') AS created_at
FROM (SELECT source_file, header, unnest(body) AS fields FROM feed_files WHERE fault IS NULL)
