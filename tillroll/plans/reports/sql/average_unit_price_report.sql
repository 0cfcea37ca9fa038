WITH sums AS (
    SELECT location, sum(amount) AS sales, nullif(sum(quantity), 0) AS units
    FROM valid_lines WHERE is_target GROUP BY location
), prices AS (
    SELECT location,
        sign(sales * units) * ((200 * abs(sales) + abs(units)) // (2 * abs(units))) AS hundredths
    FROM sums
)
SELECT location, hundredths / 100 AS avg_unit_price,
    concat(location, chr(9), hundredths::DECIMAL(30, 0) * 0.01) AS report_line
FROM prices
