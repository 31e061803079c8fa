-- uses: boxed_values
SELECT
    feed,
    column_name,
    count(*) AS value_count,
    min(value) AS min_value,
    least(min(value) FILTER (side IS DISTINCT FROM 'low'), q1) AS whisker_low,
    q1,
    median(value) AS median_value,
    q3,
    greatest(max(value) FILTER (side IS DISTINCT FROM 'high'), q3) AS whisker_high,
    max(value) AS max_value,
    count(side) AS flier_count
FROM boxed_values
GROUP BY feed, column_name, q1, q3
