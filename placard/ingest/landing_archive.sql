WITH placed AS (
    SELECT feed_id, regexp_replace(file_path, '^active/', 'backup/') AS new_path,
           starts_with(file_path, 'active/') AS moved, body
    FROM landing_files
)
SELECT feed_id, new_path AS file_path, moved, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM placed
QUALIFY row_number() OVER (PARTITION BY feed_id, new_path ORDER BY moved DESC) = 1
