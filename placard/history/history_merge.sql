-- uses: snapshot_order
SELECT camis, inspection_date, inspection_type, violation_code, score, grade, action, dba,
       min(snapshot_date) OVER citation AS first_seen,
       snapshot_date AS last_seen,
       count(DISTINCT snapshot_date) OVER citation AS snapshot_count,
       is_newest AS is_current
FROM inspection_snapshots JOIN snapshot_order USING (snapshot_date)
WINDOW citation AS (PARTITION BY camis, inspection_date, inspection_type, violation_code)
QUALIFY row_number() OVER (
    citation ORDER BY snapshot_date DESC, score DESC NULLS LAST, grade NULLS LAST, action NULLS LAST, dba NULLS LAST
) = 1
