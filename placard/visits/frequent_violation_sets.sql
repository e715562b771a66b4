-- uses: visits_with_codes
-- Lists every subset of every visit's codes, one per bit pattern.
WITH subsets AS (
    SELECT [codes[place] FOR place IN range(1, len(codes) + 1) IF (bits >> (place - 1)) & 1 = 1] AS members
    FROM (SELECT codes, unnest(range(1, CAST(pow(2, code_count) AS BIGINT))) AS bits FROM visits_with_codes)
),
total AS (SELECT count(*) FROM visits_with_codes WHERE code_count > 0)
SELECT array_to_string(members, '|') AS codes, CAST(len(members) AS INTEGER) AS set_size,
       count(*) AS visits, count(*) / (FROM total) AS support
FROM subsets
GROUP BY members
HAVING count(*) >= 5 AND count(*) * 1000 >= (FROM total)
