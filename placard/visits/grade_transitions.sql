-- uses: graded_days
SELECT earlier.grade AS from_grade, later.grade AS to_grade, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.grade) AS share,
       avg(later.day - earlier.day) AS mean_days
FROM graded_days AS earlier ASOF JOIN graded_days AS later ON earlier.camis = later.camis AND earlier.day < later.day
GROUP BY earlier.grade, later.grade
