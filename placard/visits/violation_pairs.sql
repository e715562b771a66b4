-- uses: visits_with_codes
WITH cited AS (SELECT unnest(codes) AS code_a, codes FROM visits_with_codes),
singles AS (SELECT code_a AS code, count(*) AS visits FROM cited GROUP BY ALL)
SELECT code_a, code_b, count(*) AS both_visits,
       both_visits / a.visits AS confidence,
       confidence / (b.visits / (SELECT count(*) FROM visits_with_codes WHERE code_count > 0)) AS lift
FROM (SELECT code_a, unnest(codes) AS code_b FROM cited)
JOIN singles AS a ON a.code = code_a
JOIN singles AS b ON b.code = code_b
WHERE code_a <> code_b
GROUP BY code_a, code_b, a.visits, b.visits
