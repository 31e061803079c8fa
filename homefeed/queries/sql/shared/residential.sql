-- uses: feeds
SELECT * FROM feeds WHERE property_type = 'Residential' AND feed != 'delta'
