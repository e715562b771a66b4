-- uses: cuisine_violation_rank, violations_per_year, top_violations_per_boro, chain_violations
WITH located AS (SELECT * FROM latest_grade WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT 'rank_cuisine' AS control, 'All' AS choice, true AS is_all
UNION SELECT 'map_boro', boro, false FROM located
UNION SELECT 'map_cuisine', cuisine_description, false FROM located
UNION SELECT 'rank_cuisine', cuisine_description, false FROM cuisine_violation_rank
UNION SELECT 'year_code', violation_code, false FROM violations_per_year
UNION SELECT 'share_boro', boro, false FROM top_violations_per_boro
UNION SELECT 'chain', dba, false FROM chain_violations
UNION SELECT 'description_code', violation_code, false FROM latest_grade WHERE violation_code IS NOT NULL
