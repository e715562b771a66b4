-- uses: landed_records
WITH paths AS (
    SELECT feed_id, file_path,
           regexp_extract(file_path, '(?s)^(.*)/data_(0|[1-9]\d{0,17})\.csv$', ['folder', 'at']) AS part
    FROM landing_files
),
edges AS (
    SELECT feed_id, file_path, lag(file_path) OVER in_order AS previous_path,
           lag(TRY_CAST(part['at'] AS BIGINT)) OVER in_order AS previous_offset
    FROM paths
    WHERE part['at'] <> ''
    WINDOW in_order AS (PARTITION BY feed_id, part['folder'] ORDER BY TRY_CAST(part['at'] AS BIGINT))
),
good AS (SELECT DISTINCT feed_id, file_path, typed.camis AS camis, typed FROM landed_records WHERE reason IS NULL),
shared AS (
    SELECT edges.feed_id, edges.file_path,
           count(DISTINCT later.camis) AS locations,
           count(*) FILTER (later.typed IS NOT DISTINCT FROM earlier.typed) AS records
    FROM edges
    JOIN good AS later ON later.feed_id = edges.feed_id AND later.file_path = edges.file_path
    JOIN good AS earlier ON earlier.feed_id = edges.feed_id AND earlier.file_path = previous_path
                        AND earlier.camis IS NOT DISTINCT FROM later.camis
    GROUP BY ALL
)
SELECT feed_id, file_path, previous_offset,
       coalesce(locations, 0) AS shared_locations, coalesce(records, 0) AS shared_records
FROM edges LEFT JOIN shared USING (feed_id, file_path)
WHERE previous_offset IS NOT NULL
