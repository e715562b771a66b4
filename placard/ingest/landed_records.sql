-- uses: page_records
SELECT feed_id, file_path, page_records.* FROM landing_files JOIN page_records ON page = sha256(body)
