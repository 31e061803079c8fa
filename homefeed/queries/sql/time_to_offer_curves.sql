-- uses: market
WITH days AS (
    SELECT
        county_or_parish,
        floor(days_on_market)::BIGINT AS market_day,
        count(*) AS leaving,
        count(*) FILTER (feed = 'sold' OR purchase_contract_date IS NOT NULL) AS offer_count
    FROM market
    WHERE county_or_parish IS NOT NULL AND days_on_market >= 0 AND days_on_market < pow(2, 63)
    GROUP BY ALL
), risks AS (
    SELECT
        county_or_parish,
        market_day,
        sum(leaving) OVER (PARTITION BY county_or_parish ORDER BY market_day DESC)::BIGINT
            AS at_risk_count,
        offer_count,
        leaving - offer_count AS censored_count
    FROM days
)
SELECT *, product(1 - offer_count / at_risk_count) OVER (
    PARTITION BY county_or_parish ORDER BY market_day
) AS waiting_share
FROM risks
