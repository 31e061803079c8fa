-- uses: judged
SELECT * FROM judged
WHERE feed = 'listing' AND identified AND list_price IS NOT NULL AND living_area > 0
    AND NOT negative_days AND NOT listed_after_contract
    AND located AND longitude BETWEEN -124 AND -114 AND is_california
