-- uses: landed_records
SELECT unnest(typed) FROM landed_records WHERE starts_with(file_path, 'active/') AND reason IS NULL
