-- uses: cuisine_violation_rank
SELECT * FROM cuisine_violation_rank WHERE rank <= 5
