WITH states AS (
    SELECT camis, CAST(inspection_date AS DATE) AS day, inspection_type, snapshot_date,
           min(grade) AS grade, max(score) AS score
    FROM inspection_snapshots
    WHERE camis IS NOT NULL AND day > DATE '1900-01-01' AND grade IN ('A', 'B', 'C', 'P', 'Z')
    GROUP BY ALL
),
pending AS (
    SELECT DISTINCT ON (camis, day, inspection_type) * FROM states WHERE grade IN ('P', 'Z') ORDER BY snapshot_date
),
outcomes AS (
    SELECT DISTINCT ON (pending.camis, pending.day, pending.inspection_type)
           pending.grade AS pending_grade, settled.grade AS final_grade,
           settled.snapshot_date - pending.day AS days, settled.score - pending.score AS score_change
    FROM pending
    LEFT JOIN states AS settled
           ON settled.camis = pending.camis AND settled.day = pending.day
          AND settled.inspection_type IS NOT DISTINCT FROM pending.inspection_type
          AND settled.snapshot_date > pending.snapshot_date AND settled.grade IN ('A', 'B', 'C')
    ORDER BY settled.snapshot_date
)
SELECT pending_grade, final_grade, count(*) AS visits,
       avg(days) AS mean_days_to_settle, avg(score_change) AS mean_score_change
FROM outcomes
GROUP BY ALL
