SELECT DISTINCT camis, inspection_date, inspection_type, violation_code, score, grade FROM inspection_snapshots
