-- uses: chain_violations
WITH everywhere AS (
    SELECT violation_code, count(DISTINCT (dba, camis)) AS all_cited,
           (SELECT count(DISTINCT (dba, camis)) FROM latest_grade) AS all_branches
    FROM latest_grade
    GROUP BY violation_code
),
compared AS (
    SELECT *, nullif(all_branches - TotalLocations, 0) AS other_branches, all_cited / all_branches AS pooled
    FROM chain_violations JOIN everywhere USING (violation_code)
)
SELECT dba, violation_code, DistinctCount AS cited_locations, TotalLocations AS total_locations,
       (all_cited - DistinctCount) / other_branches AS rate_elsewhere,
       (DistinctCount / TotalLocations - rate_elsewhere)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / TotalLocations + 1 / other_branches)), 0) AS z_score
FROM compared
