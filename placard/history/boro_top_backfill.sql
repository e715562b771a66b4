-- uses: snapshot_latest_grade, snapshot_order
WITH top_five AS (
    SELECT snapshot_date, boro, violation_code, count(*) AS count,
           CAST(rank() OVER (PARTITION BY snapshot_date, boro ORDER BY count(*) DESC) AS INTEGER) AS rank
    FROM snapshot_latest_grade
    GROUP BY snapshot_date, boro, violation_code
    QUALIFY rank <= 5
)
SELECT later.*, earlier.rank AS previous_rank
FROM top_five AS later
JOIN snapshot_order ON snapshot_order.snapshot_date = later.snapshot_date
LEFT JOIN top_five AS earlier
       ON earlier.snapshot_date = previous_date
      AND earlier.boro IS NOT DISTINCT FROM later.boro
      AND earlier.violation_code IS NOT DISTINCT FROM later.violation_code
