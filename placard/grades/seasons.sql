SELECT month, ['Winter', 'Spring', 'Summer', 'Autumn'][month % 12 // 3 + 1] AS season
FROM range(1, 13) AS months(month)
