-- uses: profiled_values
WITH ranges AS (
    SELECT
        feed,
        column_name,
        min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi
    FROM profiled_values
    GROUP BY ALL
), binned AS (
    SELECT
        feed,
        column_name,
        least(floor(50 * (value - lo) / (hi - lo)), 49)::INT AS bin_no,
        count(*) AS in_bin
    FROM profiled_values JOIN ranges USING (feed, column_name)
    GROUP BY ALL
)
SELECT
    feed, column_name, bin_no,
    lo + bin_no * (hi - lo) / 50 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
    coalesce(in_bin, 0) AS value_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN binned USING (feed, column_name, bin_no)
