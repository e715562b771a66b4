SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date,
       snapshot_date = max(snapshot_date) OVER () AS is_newest
FROM (SELECT DISTINCT snapshot_date FROM inspection_snapshots)
