SELECT camis, snapshot_date, min(dba) AS dba, min(phone) AS phone,
       min(cuisine_description) AS cuisine_description, min(boro) AS boro
FROM inspection_snapshots
WHERE camis IS NOT NULL
GROUP BY ALL
