-- uses: residential
-- One row per residential record and record column.
UNPIVOT (
    SELECT
        feed,
        source_file,
        if(
            COLUMNS(
                * EXCLUDE (feed, feed_pos, source_file, export_month, concessions_amount)
            ) IS NULL,
            1,
            0
        )
    FROM residential
) ON COLUMNS(* EXCLUDE (feed, source_file)) INTO NAME column_name VALUE missing
