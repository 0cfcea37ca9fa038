WITH prices AS (
    SELECT location, jan_code, sale_date, unit_price, sum(quantity) AS sold
    FROM receipt_lines
    WHERE unit_price > 0 AND quantity > 0 AND jan_code <> ''
        AND location IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT location, jan_code, sale_date, sum(sold) AS day_units,
        first(unit_price ORDER BY sold DESC, unit_price DESC) AS price
    FROM prices GROUP BY ALL
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY location, jan_code ORDER BY sale_date)
        - row_number() OVER (PARTITION BY location, jan_code, price ORDER BY sale_date) AS run
    FROM days
)
SELECT location, jan_code, min(sale_date) AS valid_from,
    lead(min(sale_date)) OVER (PARTITION BY location, jan_code ORDER BY min(sale_date)) AS valid_to,
    price AS unit_price, sum(day_units)::BIGINT AS units
FROM runs
GROUP BY location, jan_code, price, run
