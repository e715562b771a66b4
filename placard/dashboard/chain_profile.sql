-- uses: chain_violations
SELECT * EXCLUDE (dba) FROM chain_violations WHERE dba = 'QUILLOBY''S COFFEE'
