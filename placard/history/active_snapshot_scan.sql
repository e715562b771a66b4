SELECT * FROM inspection_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM inspection_snapshots)
