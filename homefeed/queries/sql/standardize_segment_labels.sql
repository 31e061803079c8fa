-- uses: residential
WITH labels AS (
    SELECT label_kind, raw_label, count(*) AS use_count, trim(concat('', list_aggr(
        [
            if(length(piece) = 2, chr(unicode(piece[2]) + 64), piece)
            FOR piece IN regexp_extract_all(raw_label, '(?s)\xC3[\x80-\xBF]|.')
        ],
        'string_agg',
        ''
    )), ' ') AS tidy
    FROM (
        SELECT
            unnest(['subtype', 'county', 'area', 'city', 'office', 'office']) AS label_kind,
            unnest([
                property_sub_type, county_or_parish, mls_area_major, city,
                list_office_name, buyer_office_name
            ]) AS raw_label
        FROM residential
    )
    WHERE raw_label IS NOT NULL
    GROUP BY label_kind, raw_label
)
SELECT
    label_kind,
    raw_label,
    first(tidy) OVER (PARTITION BY label_kind, lower(tidy) ORDER BY uses DESC, tidy)
        AS standard_label,
    use_count,
    count(*) OVER (PARTITION BY label_kind, lower(tidy)) AS variant_count
FROM (SELECT *, sum(use_count) OVER (PARTITION BY label_kind, tidy) AS uses FROM labels)
