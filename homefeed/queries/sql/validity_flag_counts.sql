-- uses: judged
WITH flagged AS (
    SELECT
        listed_after_contract AS contract_before_listing_flag,
        negative_days AS negative_timeline_flag,
        missing_coords, sentinel_coords, cal_coords, is_california
    FROM judged
    WHERE feed = 'listing' AND identified AND list_price IS NOT NULL AND living_area IS NOT NULL
)
SELECT
    flag,
    count(*) AS checked_count,
    count(*) FILTER (holds) AS true_count,
    count(*) FILTER (holds != (flag = 'is_california')) AS failing_count
FROM (UNPIVOT flagged ON COLUMNS(*) INTO NAME flag VALUE holds)
GROUP BY flag
