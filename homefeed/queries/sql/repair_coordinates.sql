-- uses: residential
WITH points AS (
    SELECT
        feed, listing_key, feed_pos, latitude AS y, longitude AS x,
        if(length(postal_code) >= 5, postal_code[:5], NULL) AS code,
        if(y > 0 AND y <= 90 AND x BETWEEN -124 AND -114, [y, x], NULL) AS point
    FROM residential
    WHERE listing_key IS NOT NULL
), latest AS (
    SELECT *, arg_max(point, feed_pos) OVER (PARTITION BY feed, listing_key) AS earlier
    FROM points
    QUALIFY row_number() OVER (PARTITION BY feed, listing_key ORDER BY feed_pos DESC) = 1
), centres AS (
    SELECT code, [median(y), median(x)] AS centre FROM latest WHERE point IS NOT NULL GROUP BY code
), repaired AS (
    SELECT feed, listing_key, CASE
        WHEN y > 0 AND y <= 90 AND x BETWEEN 114 AND 124 THEN {how: 'sign', place: [y, -x]}
        WHEN x > 0 AND x <= 90 AND y BETWEEN -124 AND -114 THEN {how: 'swapped', place: [x, y]}
        WHEN earlier IS NOT NULL THEN {how: 'history', place: earlier}
        ELSE {how: if(centre IS NULL, 'none', 'postal_code'), place: centre}
    END AS way
    FROM latest LEFT JOIN centres USING (code)
    WHERE y IS NULL OR y = 0 OR x IS NULL OR x >= 0
)
SELECT feed, listing_key, way.how AS repair, way.place[1] AS latitude, way.place[2] AS longitude
FROM repaired
