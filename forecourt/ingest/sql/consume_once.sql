-- uses: file_outcomes
SELECT file_name,
       CASE status WHEN 'accepted' THEN least(len(runs), 1) WHEN 'rejected' THEN len(runs) ELSE 0 END::INT AS attempts,
       CASE WHEN status = 'accepted' AND len(runs) > 0 THEN 'archive' ELSE 'inbox' END AS location,
       CASE WHEN status = 'accepted' THEN runs[1] END AS archived_at,
       CASE WHEN status = 'accepted' AND len(runs) > 0 THEN row_count ELSE 0 END AS row_count
FROM (
    SELECT file_name,
           list_filter(['2025-12-11', '2025-12-21', '2026-01-01']::TIMESTAMP[], lambda run: run > arrived_at) AS runs
    FROM address_files
)
LEFT JOIN file_outcomes ON source_file = file_name
