-- uses: judged
SELECT * FROM judged
WHERE feed = 'sold' AND identified AND close_date IS NOT NULL
    AND close_price > 0 AND living_area > 0 AND counts_fit
    AND NOT listed_after_close AND NOT contract_after_close AND located AND is_california
