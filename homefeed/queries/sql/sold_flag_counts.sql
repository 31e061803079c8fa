-- uses: judged
WITH flagged AS (
    SELECT
        listed_after_close AS listing_after_close_flag,
        contract_after_close AS purchase_after_close_flag,
        negative_days AS negative_timeline_flag,
        missing_coords, sentinel_coords, cal_coords, is_california
    FROM judged
    WHERE feed = 'sold' AND identified AND close_price IS NOT NULL AND close_date IS NOT NULL
)
SELECT
    flag,
    count(*) AS checked_count,
    count(*) FILTER (holds) AS true_count,
    count(*) FILTER (holds != (flag = 'is_california')) AS failing_count
FROM (UNPIVOT flagged ON COLUMNS(*) INTO NAME flag VALUE holds)
GROUP BY flag
