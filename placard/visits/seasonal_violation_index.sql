-- uses: visits_with_codes, seasons
WITH boro_codes AS (SELECT DISTINCT boro, unnest(codes) AS violation_code FROM visits_with_codes),
counted AS (
    SELECT boro_codes.boro, violation_code, season,
           count(*) FILTER (list_contains(codes, violation_code)) AS cited_visits,
           count(*) AS season_visits
    FROM visits_with_codes
    JOIN seasons ON month = month(visit_day)
    JOIN boro_codes ON boro_codes.boro IS NOT DISTINCT FROM visits_with_codes.boro
    GROUP BY ALL
)
SELECT *, cited_visits / season_visits / (sum(cited_visits) OVER all_year / sum(season_visits) OVER all_year)
              AS seasonal_index
FROM counted
WINDOW all_year AS (PARTITION BY boro, violation_code)
