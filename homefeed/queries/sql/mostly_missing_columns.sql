-- uses: null_counts
SELECT * FROM null_counts WHERE 10 * present_count < row_count
