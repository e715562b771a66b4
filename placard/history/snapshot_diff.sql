-- uses: snapshot_order
WITH contents AS (
    SELECT snapshot_date,
           struct_pack(camis, inspection_date, inspection_type, violation_code) AS citation,
           list_sort(list(DISTINCT struct_pack(action, violation_description, critical_flag, score, grade, grade_date)))
               AS content,
           count(*) AS row_count
    FROM inspection_snapshots
    GROUP BY ALL
),
later AS (SELECT contents.* FROM contents JOIN snapshot_order USING (snapshot_date) WHERE previous_date IS NOT NULL),
earlier AS (
    SELECT snapshot_order.snapshot_date, citation, content, row_count
    FROM contents JOIN snapshot_order ON previous_date = contents.snapshot_date
)
SELECT coalesce(later.snapshot_date, earlier.snapshot_date) AS snapshot_date,
       unnest(coalesce(later.citation, earlier.citation)),
       CASE WHEN earlier.content IS NULL THEN 'added' WHEN later.content IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       coalesce(earlier.row_count, 0) AS rows_before,
       coalesce(later.row_count, 0) AS rows_after
FROM earlier
FULL JOIN later ON earlier.snapshot_date = later.snapshot_date AND earlier.citation IS NOT DISTINCT FROM later.citation
WHERE earlier.content IS DISTINCT FROM later.content
