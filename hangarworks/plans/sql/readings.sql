-- uses: aircraft_rows, component_rows, event_rows
-- Every text that has to be interpreted, read as a time, as a date and as a number.
WITH texts AS (
    SELECT unnest([entered_service_date, monthly_flight_hours]) AS text FROM aircraft_rows
    UNION
    SELECT install_date FROM component_rows
    UNION
    SELECT unnest([
        base_code, opened_at, closed_at, record_loaded_at, hours_since_overhaul,
        component_age_hours, staffing_level, parts_backorder
    ]) FROM event_rows
), attempts AS (
    SELECT
        text,
        regexp_replace(text, $padding, '', 'g') AS bare,
        regexp_full_match(bare, $time_form) AS is_time,
        regexp_full_match(bare, $date_form) AS is_date,
        regexp_full_match(bare, $number_form) AS is_number,
        try_strptime(bare, [
            '%Y-%m-%d %H:%M:%S', '%m/%d/%Y %H:%M', '%d-%b-%Y %H:%M:%S', '%Y-%m-%d',
            '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y', '%d/%m/%Y', '%Y/%m/%d', '%d-%b-%Y', '%B %d, %Y'
        ]) AS moment,
        try_cast(bare AS double) AS amount
    FROM texts
)
SELECT
    text,
    bare,
    CASE WHEN is_time AND year(moment) > 0 THEN moment END AS as_time,
    CASE WHEN (is_time OR is_date) AND year(moment) > 0 THEN moment::date END AS as_date,
    CASE WHEN is_number AND isfinite(amount) THEN amount END AS as_number
FROM attempts
