-- uses: feeds
WITH cells AS (
    SELECT if(feed = 'delta', 'sold', feed) AS feed, column_name, export_month, value
    FROM feeds UNPIVOT (value FOR column_name IN (
        close_price, list_price, original_list_price, living_area, lot_size_acres,
        bedrooms_total, bathrooms_total_integer, days_on_market, year_built
    ))
    WHERE property_type = 'Residential' AND isfinite(value)
), months AS (
    SELECT
        feed, column_name, export_month, count(*) AS value_count, median(value) AS median_value,
        lag(export_month) OVER (PARTITION BY feed, column_name ORDER BY export_month) AS prior_month
    FROM cells
    GROUP BY feed, column_name, export_month
), gaps AS (
    SELECT months.*, abs(
        count(*) FILTER (cells.export_month != prior_month) OVER so_far / value_count
        - count(*) FILTER (cells.export_month = prior_month) OVER so_far
            / nullif(count(*) OVER pair - value_count, 0)
    ) AS gap
    FROM months JOIN cells USING (feed, column_name)
    WHERE cells.export_month IN (months.export_month, prior_month)
    WINDOW pair AS (PARTITION BY feed, column_name, months.export_month),
        so_far AS (PARTITION BY feed, column_name, months.export_month ORDER BY value)
)
SELECT * EXCLUDE (gap), max(gap) AS distance FROM gaps GROUP BY ALL
