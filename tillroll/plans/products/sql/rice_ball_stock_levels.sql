WITH days AS (
    SELECT location, sale_date,
        sum(if(category_name = 'おにぎり・おむすび', quantity, 0))::BIGINT AS units
    FROM receipt_lines
    WHERE quantity > 0 AND location IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT location, isodow(sale_date)::INTEGER AS weekday, count(*) AS trading_days,
    avg(units) AS mean_units, list_sort(list(units))[(9 * count(*) + 9) // 10] AS stock_units,
    max(units) AS max_units
FROM days
GROUP BY location, weekday
