-- uses: top_violations_per_boro
SELECT boro, violation_code, count,
       CAST(100 * count AS DOUBLE) / CAST(sum(count) OVER (PARTITION BY boro) AS DOUBLE) AS pct,
       printf('%.1f%%', pct) AS pct_label
FROM top_violations_per_boro
WHERE boro IS NOT NULL
