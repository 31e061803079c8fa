-- uses: residential
WITH core AS (
    SELECT
        feed,
        unnest(['close_price', if(feed = 'sold', 'list_price', 'living_area'), 'days_on_market'])
            AS column_name,
        unnest([close_price, if(feed = 'sold', list_price, living_area), days_on_market]) AS given
    FROM residential
)
SELECT
    feed,
    column_name,
    count(value) AS value_count,
    avg(value) AS mean_value,
    stddev_samp(value) AS std_dev,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q1,
    median(value) AS median_value,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max_value
FROM (SELECT *, CASE WHEN isfinite(given) THEN given END AS value FROM core)
GROUP BY ALL
