WITH weeks AS (
    SELECT category_name, jan_code, ln(sum(quantity)) AS y, ln(sum(amount) / sum(quantity)) AS x
    FROM till_lines
    WHERE unit_price > 0 AND quantity > 0 AND jan_code <> ''
        AND sale_date IS NOT NULL AND category_name IS NOT NULL
    GROUP BY category_name, jan_code, date_trunc('week', sale_date)
), centred AS (
    SELECT category_name, jan_code, x - avg(x) OVER w AS dx, y - avg(y) OVER w AS dy
    FROM weeks WINDOW w AS (PARTITION BY category_name, jan_code)
)
SELECT category_name, count(DISTINCT jan_code) AS product_count, count(*) AS observations,
    if(sum(dx * dx) >= 0.000001, round(sum(dx * dy) / sum(dx * dx), 6), NULL) AS elasticity
FROM centred
GROUP BY category_name
