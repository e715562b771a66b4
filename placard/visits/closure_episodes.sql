WITH actions AS (
    SELECT DISTINCT camis, CAST(inspection_date AS DATE) AS day, action
    FROM inspections
    WHERE camis IS NOT NULL AND day > DATE '1900-01-01'
),
closing AS (SELECT * FROM actions WHERE action = 'Closed'),
reopening AS (SELECT * FROM actions WHERE action = 'Reopened')
SELECT closing.camis, min(closing.day) AS closed_day, reopening.day AS reopened_day,
       CAST(reopening.day - min(closing.day) AS INTEGER) AS days_closed, count(*) AS closed_events
FROM closing ASOF LEFT JOIN reopening ON closing.camis = reopening.camis AND closing.day <= reopening.day
GROUP BY closing.camis, reopening.day
