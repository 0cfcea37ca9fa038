-- The till feed with the derived columns that many statements need.
SELECT
    *,
    unit_price * quantity AS amount,
    (category_name IN (FROM nutrition)) IS TRUE AS is_target,
    date_trunc('month', sale_date)::DATE AS sale_month,
    regexp_replace(location, '[0-9]+$', '') AS area_type,
    CASE WHEN hour BETWEEN 0 AND 23 AND minute BETWEEN 0 AND 59 AND second BETWEEN 0 AND 59
        THEN sale_date + make_time(hour, minute, second) END AS sold_at,
    CASE WHEN location IS NOT NULL AND sale_date IS NOT NULL AND receipt_id IS NOT NULL
        THEN struct_pack(location, sale_date, receipt_id) END AS receipt
FROM receipt_lines
