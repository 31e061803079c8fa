-- uses: dated
SELECT
    export_month,
    count(*) AS row_count,
    count(*) FILTER (is_home) AS residential_count,
    count(*) FILTER (
        is_home AND (
            listing_key IS NULL OR list_price IS NULL OR city IS NULL OR living_area IS NULL
        )
    ) AS missing_required_count,
    count(*) FILTER (is_home AND parsed_count < list_count(sent)) AS unreadable_date_count,
    count(*) FILTER (
        is_home AND (days_on_market < 0 OR listing_contract_date > purchase_contract_date)
    ) AS bad_timeline_count,
    count(*) FILTER (is_home AND (latitude != 0 AND longitude < 0) IS NOT TRUE) AS bad_coords_count
FROM (
    SELECT
        *,
        property_type = 'Residential' AS is_home,
        list_count([*COLUMNS('_date$')]) AS parsed_count
    FROM dated
    WHERE feed = 'listing'
)
GROUP BY ALL
