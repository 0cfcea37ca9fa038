WITH sold AS (
    SELECT DISTINCT location, jan_code, sale_date,
        dense_rank() OVER (PARTITION BY location ORDER BY sale_date) AS day_no
    FROM receipt_lines
    WHERE quantity > 0 AND location IS NOT NULL AND sale_date IS NOT NULL AND jan_code <> ''
), paces AS (
    SELECT location, jan_code, count(*) AS selling_days, max(day_no) - min(day_no) + 1 AS open_days
    FROM sold GROUP BY ALL
)
SELECT location, jan_code, sale_date AS last_sold, lead(sale_date) OVER w AS next_sold,
    (lead(day_no) OVER w - day_no - 1)::INTEGER AS silent_days,
    silent_days * selling_days / open_days AS expected_selling_days
FROM sold JOIN paces USING (location, jan_code)
WINDOW w AS (PARTITION BY location, jan_code ORDER BY sale_date)
QUALIFY silent_days * selling_days >= 4 * open_days
