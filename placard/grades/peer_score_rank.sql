-- uses: latest_grade
WITH scored AS (
    SELECT camis, min(boro) AS boro, min(cuisine_description) AS cuisine_description, max(score) AS score
    FROM latest_grade
    GROUP BY camis
    HAVING max(score) IS NOT NULL
)
SELECT *,
       count(*) OVER peers AS peer_count,
       CAST(rank() OVER (peers ORDER BY score) AS INTEGER) AS rank,
       (rank() OVER (peers ORDER BY score DESC) - 1) / count(*) OVER peers AS worse_share,
       avg(score) OVER peers AS peer_mean
FROM scored
WINDOW peers AS (PARTITION BY boro, cuisine_description)
