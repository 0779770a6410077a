-- Repair and publish the two escalation sheets. A sheet given as CSV is read from there, not the data folder.
-- What escalation_feed_ingest returns with its defaults, stated for DuckDB.
WITH lines AS (
    SELECT
        row_id,
        sheet,
        if(regexp_matches(cells[1], 'ov|mv', 'i'), 'MOV' || regexp_replace(cells[1], '\D', '', 'g'), NULL) AS crn,
        crn || ' - ' || trim(cells[2], ' ') AS escalation_key,
        regexp_full_match(cells[3], '\d\d?/\d\d?/\d{4}') AS slashed,
        coalesce(
            if(sheet = 'social_escalations' AND slashed, try_strptime(cells[3], '%d/%m/%Y'), NULL),
            if(
                regexp_full_match(cells[3], '\d\d?-[A-Za-z]{3}-\d\d'),
                try_strptime(cells[3][:-3] || '20' || cells[3][-2:], '%d-%b-%Y'),
                NULL
            ),
            if(slashed, try_strptime(cells[3], '%m/%d/%Y'), NULL)
        )::DATE AS received_on
    FROM sheet_rows
    WHERE sheet IN ('social_escalations', 'office_escalations')
)
SELECT * EXCLUDE (slashed), if(crn IS NULL, 'bad_reference', if(received_on IS NULL, 'bad_date', 'ok')) AS status
FROM lines
