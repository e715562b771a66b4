-- Every record after the first of each distinct page text, landed or served, split and checked.
WITH texts AS (SELECT body FROM landing_files UNION SELECT body FROM source_pages),
record_lists AS (SELECT sha256(body) AS page, regexp_extract_all(body, '(?:"[^"]*"?|[^"\n])+') AS records FROM texts),
records AS (
    SELECT page, generate_subscripts(records, 1) AS record_number, unnest(records) AS raw_record FROM record_lists
),
fields AS (
    SELECT *, [
        nullif(replace(regexp_extract(field, '^"?((?:[^"]|"")*)', 1), '""', '"'), '')
        FOR field IN regexp_extract_all(',' || raw_record, ',((?:"[^"]*"?|[^",])*)', 1)
    ] AS f
    FROM records
    WHERE record_number > 1
),
converted AS (
    SELECT *,
           TRY_CAST(regexp_extract(f[14], '^-?\d{1,18}$') AS BIGINT) AS points,
           [
               TRY_CAST(regexp_extract(text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}$') AS TIMESTAMP)
               FOR text IN [f[9], f[16], f[17]]
           ] AS times
    FROM fields
)
SELECT page, record_number, raw_record, f[9] AS date_text, CAST(len(f) AS INTEGER) AS field_count,
       CASE WHEN len(f) <> 27 THEN 'field_count'
            WHEN f[14] IS NOT NULL AND points IS NULL THEN 'score'
            WHEN list_count(times) < list_count([f[9], f[16], f[17]]) THEN 'timestamp'
       END AS reason,
       {
           camis: f[1], dba: f[2], boro: f[3], building: f[4], street: f[5], zipcode: f[6], phone: f[7],
           cuisine_description: f[8], inspection_date: times[1], action: f[10], violation_code: f[11],
           violation_description: f[12], critical_flag: f[13], score: points, grade: f[15], grade_date: times[2],
           record_date: times[3], inspection_type: f[18], latitude: f[19], longitude: f[20],
           community_board: f[21], council_district: f[22], census_tract: f[23], bin: f[24], bbl: f[25],
           nta: f[26], location_point1: f[27]
       } AS typed
FROM converted
