-- uses: graded_days
WITH held AS (
    SELECT month_end, boro, grade
    FROM (SELECT DISTINCT last_day(day) AS month_end FROM graded_days) JOIN graded_days ON day <= month_end
    QUALIFY row_number() OVER (PARTITION BY month_end, camis ORDER BY day DESC) = 1
)
SELECT month_end, boro, grade, count(*) AS location_count,
       count(*) / sum(count(*)) OVER (PARTITION BY month_end, boro) AS share
FROM held
GROUP BY month_end, boro, grade
