-- uses: clean_sales
SELECT
    listing_key, county_or_parish, property_sub_type, close_price, segment_count,
    own[1] - 1.5 * (own[2] - own[1]) AS lower_fence,
    own[2] + 1.5 * (own[2] - own[1]) AS upper_fence,
    close_price NOT BETWEEN lower_fence AND upper_fence AS local_outlier,
    close_price NOT BETWEEN whole[1] - 1.5 * (whole[2] - whole[1])
        AND whole[2] + 1.5 * (whole[2] - whole[1]) AS global_outlier
FROM (
    SELECT
        *,
        count(*) OVER segment AS segment_count,
        quantile_cont(close_price, [0.25, 0.75]) OVER segment AS own,
        quantile_cont(close_price, [0.25, 0.75]) OVER () AS whole
    FROM clean_sales
    WINDOW segment AS (PARTITION BY county_or_parish, property_sub_type)
)
