-- uses: location_states
WITH starts AS (
    SELECT *, [dba, phone, cuisine_description, boro] AS state
    FROM location_states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY camis ORDER BY snapshot_date)
)
SELECT camis, CAST(row_number() OVER by_date AS INTEGER) AS version, dba, phone, cuisine_description, boro,
       snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to
FROM starts
WINDOW by_date AS (PARTITION BY camis ORDER BY snapshot_date)
