-- uses: latest_grade, seasons
WITH observations AS (
    SELECT * FROM (
        SELECT violation_code,
               unnest(['cuisine', 'boro', 'season']) AS factor,
               unnest([cuisine_description, boro, season]) AS value
        FROM latest_grade JOIN seasons ON month = inspection_month
    )
    WHERE violation_code IS NOT NULL AND value IS NOT NULL
),
codes AS (SELECT factor, violation_code, count(*) AS code_rows FROM observations GROUP BY ALL),
factor_levels AS (SELECT factor, value, count(*) AS value_rows FROM observations GROUP BY ALL),
totals AS (SELECT factor, count(*) AS n, count(DISTINCT value) AS factor_values FROM observations GROUP BY ALL),
filled AS (SELECT factor, violation_code, value, count(*) AS hits FROM observations GROUP BY ALL),
cells AS (
    SELECT *, coalesce(hits, 0) AS observed, value_rows * (code_rows / n) AS expected
    FROM codes
    JOIN factor_levels USING (factor)
    JOIN totals USING (factor)
    LEFT JOIN filled USING (factor, violation_code, value)
)
SELECT factor, violation_code, code_rows, factor_values,
       CASE WHEN factor_values > 1 AND code_rows < n
            THEN sum(pow(observed - expected, 2) / expected
                     + pow(observed - expected, 2) / nullif(value_rows - expected, 0))
       END AS chi_square,
       sqrt(chi_square / n) AS cramers_v
FROM cells
GROUP BY factor, violation_code, code_rows, factor_values, n
