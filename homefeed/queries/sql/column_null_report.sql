-- uses: null_counts
SELECT *, 10 * present_count < row_count AS high_missing FROM null_counts
