-- uses: profiled_values
SELECT
    *,
    quantile_cont(value, 0.25) OVER (PARTITION BY feed, column_name) AS q1,
    quantile_cont(value, 0.75) OVER (PARTITION BY feed, column_name) AS q3,
    CASE
        WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) THEN 'high'
    END AS side
FROM profiled_values
