WITH declared AS (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE inspections)),
cells AS (
    UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM inspections) ON COLUMNS(*) INTO NAME column_name VALUE value
),
frequencies AS (SELECT column_name, value, count(*) AS uses FROM cells GROUP BY ALL)
SELECT column_name,
       (SELECT count(*) FROM inspections) AS row_count,
       CAST((SELECT count(*) FROM inspections) - coalesce(sum(uses), 0) AS BIGINT) AS null_count,
       count(value) AS distinct_count,
       CAST(max(length(value)) FILTER (is_text) AS INTEGER) AS max_length,
       first(value ORDER BY uses DESC, value) FILTER (is_text) AS top_value,
       max(uses) FILTER (is_text) AS top_count
FROM declared LEFT JOIN frequencies USING (column_name)
GROUP BY column_name
