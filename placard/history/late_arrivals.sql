-- uses: snapshot_order
WITH arrivals AS (
    SELECT camis, CAST(inspection_date AS DATE) AS day, min(snapshot_date) AS first_seen
    FROM inspection_snapshots
    WHERE camis IS NOT NULL AND day > DATE '1900-01-01'
    GROUP BY ALL
)
SELECT first_seen, count(*) AS new_visits, count(*) FILTER (day < previous_date) AS late_visits,
       avg(first_seen - day) AS mean_lag_days, CAST(max(first_seen - day) AS INTEGER) AS max_lag_days
FROM arrivals JOIN snapshot_order ON snapshot_date = first_seen
WHERE previous_date IS NOT NULL
GROUP BY first_seen
