-- uses: paged_export
SELECT * EXCLUDE (page_offset) FROM paged_export WHERE page_offset = 0
