SELECT row_number() OVER (
           ORDER BY camis NULLS FIRST, dba NULLS FIRST, boro NULLS FIRST, building NULLS FIRST, street NULLS FIRST,
                    zipcode NULLS FIRST, phone NULLS FIRST, cuisine_description NULLS FIRST,
                    inspection_date NULLS FIRST, action NULLS FIRST, violation_code NULLS FIRST,
                    violation_description NULLS FIRST, critical_flag NULLS FIRST, score NULLS FIRST,
                    grade NULLS FIRST, grade_date NULLS FIRST, record_date NULLS FIRST, inspection_type NULLS FIRST,
                    latitude NULLS FIRST, longitude NULLS FIRST, community_board NULLS FIRST,
                    council_district NULLS FIRST, census_tract NULLS FIRST, bin NULLS FIRST, bbl NULLS FIRST,
                    nta NULLS FIRST, location_point1 NULLS FIRST
       ) - 1 AS row_offset,
       row_offset // 50000 * 50000 AS page_offset,
       *
FROM inspections
