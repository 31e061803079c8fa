-- uses: market
WITH RECURSIVE records AS (
    SELECT
        listing_key,
        days_on_market,
        CASE WHEN regexp_matches(parcel_number, '[1-9]') THEN parcel_number END AS parcel,
        nullif(lower(trim(unparsed_address, ' ')), '') AS street,
        nullif(postal_code[:5], '') AS zip
    FROM market
    WHERE listing_key IS NOT NULL
), links AS (
    SELECT a.listing_key AS here, b.listing_key AS there
    FROM records AS a JOIN records AS b USING (parcel)
    UNION
    SELECT a.listing_key, b.listing_key FROM records AS a JOIN records AS b USING (street, zip)
), reachable AS (
    SELECT listing_key, listing_key AS here FROM records
    UNION
    SELECT listing_key, there FROM reachable JOIN links USING (here)
)
SELECT
    listing_key,
    property_key,
    count(*) OVER home AS listing_count,
    sum(greatest(days_on_market, 0)) OVER home AS total_days_on_market
FROM records
JOIN (SELECT listing_key, min(here) AS property_key FROM reachable GROUP BY ALL) USING (listing_key)
WINDOW home AS (PARTITION BY property_key)
