-- uses: landed_records
SELECT feed_id, file_path, record_number, field_count, reason, raw_record FROM landed_records WHERE reason IS NOT NULL
