-- uses: clean_sales
WITH RECURSIVE trims AS (
    SELECT
        county_or_parish, count(*) AS sale_count, 0 AS trim_rounds,
        list(close_price) AS prices, quantile_cont(close_price, [0.25, 0.75]) AS q
    FROM clean_sales
    WHERE county_or_parish IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT
        county_or_parish,
        sale_count,
        trim_rounds + 1,
        kept,
        list_aggr(kept, 'quantile_cont', [0.25, 0.75])
    FROM (
        SELECT
            *,
            [
                p FOR p IN prices IF p BETWEEN q[1] - 1.5 * (q[2] - q[1])
                    AND q[2] + 1.5 * (q[2] - q[1])
            ] AS kept
        FROM trims
    )
    WHERE len(kept) < len(prices)
)
SELECT
    county_or_parish,
    sale_count,
    len(prices) AS kept_count,
    trim_rounds,
    q[1] - 1.5 * (q[2] - q[1]) AS lower_fence,
    q[2] + 1.5 * (q[2] - q[1]) AS upper_fence,
    list_median(prices) AS median_close_price
FROM trims
QUALIFY trim_rounds = max(trim_rounds) OVER (PARTITION BY county_or_parish)
