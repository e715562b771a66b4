WITH used_names AS (
    SELECT dba, count(DISTINCT camis) AS location_count,
           translate(dba, 'abcdefghijklmnopqrstuvwxyz''’', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS upper_case,
           regexp_split_to_array(upper_case, '#\d+|[\x00-\x2f\x3a-\x40\x5b-\x7f]') AS parts
    FROM inspections
    WHERE dba IS NOT NULL
    GROUP BY dba
),
words AS (SELECT dba, location_count, unnest(parts) AS word, generate_subscripts(parts, 1) AS place FROM used_names)
SELECT dba,
       string_agg(word, ' ' ORDER BY place) FILTER (word <> '' AND word NOT IN (SELECT word FROM name_stop_words))
           AS clean_name,
       location_count
FROM words
GROUP BY dba, location_count
