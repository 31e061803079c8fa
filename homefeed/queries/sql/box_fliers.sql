-- uses: boxed_values
SELECT feed, feed_pos, column_name, listing_key, value AS flier_value, side
FROM boxed_values
WHERE side IS NOT NULL
