-- uses: location_states, snapshot_order
WITH presence AS (SELECT *, list(snapshot_date) OVER (PARTITION BY camis) AS present_on FROM location_states)
SELECT snapshot_date, camis, CASE WHEN snapshot_date = list_min(present_on) THEN 'new' ELSE 'returned' END AS event, dba
FROM presence JOIN snapshot_order USING (snapshot_date)
WHERE previous_date IS NOT NULL AND NOT list_contains(present_on, previous_date)
UNION ALL
SELECT snapshot_order.snapshot_date, camis, 'gone', dba
FROM presence JOIN snapshot_order ON previous_date = presence.snapshot_date
WHERE NOT list_contains(present_on, snapshot_order.snapshot_date)
