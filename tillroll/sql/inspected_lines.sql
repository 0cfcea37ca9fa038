-- Every export line with its typed fields and, if it is malformed, the reason.
WITH split AS (
    SELECT *, string_split(rtrim(ltrim(line_text, chr(65279)), chr(13)), ',') AS f
    FROM export_lines
), numbered AS (
    SELECT *,
        [if(regexp_full_match(x, '[+-]?[0-9]+'), try_cast(x AS INTEGER), NULL) FOR x IN f] AS n
    FROM split
), typed AS (
    SELECT
        file_name, line_no, delivered_at, line_text, len(f)::INTEGER AS field_count,
        f[1] AS location, f[2] AS receipt_id, n[3] AS year, n[4] AS month, n[5] AS day,
        n[6] AS weekday, f[7] AS holiday_flag, n[8] AS hour, n[9] AS minute, n[10] AS second,
        f[11] AS buyer_sex, f[12] AS buyer_age, f[13] AS item_name, f[14] AS jan_code,
        n[15]::BIGINT AS unit_price, n[16]::BIGINT AS quantity, n[17]::BIGINT AS line_total,
        f[18] AS maker, f[19] AS category_code, f[20] AS category_name,
        if(n[3] BETWEEN 1000 AND 9999, try(make_date(n[3], n[4], n[5])), NULL) AS sale_date
    FROM numbered
)
SELECT *, CASE
    WHEN field_count <> 20 THEN 'wrong_field_count'
    WHEN category_name = '' THEN 'empty_category'
    WHEN sale_date IS NULL THEN 'bad_date'
    WHEN (weekday BETWEEN 1 AND 7) IS NOT TRUE THEN 'bad_weekday'
    WHEN unit_price + quantity + line_total IS NULL THEN 'bad_measure'
END AS reason
FROM typed
