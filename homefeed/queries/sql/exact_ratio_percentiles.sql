-- uses: clean_sales
SELECT
    measure,
    unnest([1, 5, 25, 50, 75, 95, 99]) AS pct,
    unnest(quantile_cont(value, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS pct_value,
    count(*) AS value_count
FROM clean_sales UNPIVOT (value FOR measure IN (price_per_sq_ft, price_ratio))
GROUP BY measure
