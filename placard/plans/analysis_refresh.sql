-- uses: cuisine_violation_rank, violations_per_year, violations_per_season, top_violations_per_boro, chain_violations
SELECT 'cuisine_violation_rank' AS summary, cuisine_description AS group_value, violation_code, count, rank,
       CAST(NULL AS BIGINT) AS total_locations
FROM cuisine_violation_rank
UNION ALL
SELECT 'violations_per_year', CAST(inspection_year AS VARCHAR), violation_code, count, NULL, NULL
FROM violations_per_year
UNION ALL
SELECT 'violations_per_season', season, violation_code, count, NULL, NULL FROM violations_per_season
UNION ALL
SELECT 'top_violations_per_boro', boro, violation_code, count, rank, NULL FROM top_violations_per_boro
UNION ALL
SELECT 'chain_violations', dba, violation_code, DistinctCount, NULL, TotalLocations FROM chain_violations
