WITH sales AS (
    FROM receipt_lines
    WHERE quantity > 0 AND location IS NOT NULL AND sale_date IS NOT NULL
        AND jan_code <> '' AND item_name <> '' AND category_name <> ''
), products AS (
    SELECT jan_code, first(category_name ORDER BY lines DESC, category_name) AS category_name,
        min(first_sold) AS launch_date
    FROM (SELECT jan_code, category_name, count(*) AS lines, min(sale_date) AS first_sold
        FROM sales GROUP BY ALL)
    GROUP BY jan_code
), names AS (
    SELECT item_name, min(sale_date) AS first_named FROM sales GROUP BY item_name
), weeks AS (
    SELECT p.*, week_no::INTEGER AS week_no, launch_date + 7 * (week_no::INTEGER - 1) AS week_start
    FROM products p, range(1, ((SELECT max(sale_date) FROM sales) - launch_date + 1) // 7 + 1) t(week_no)
    WHERE launch_date >= (SELECT min(sale_date) FROM sales) + 28
        AND launch_date = (SELECT min(first_named) FROM sales s JOIN names USING (item_name)
            WHERE s.jan_code = p.jan_code)
), category_days AS (
    SELECT p.category_name, sale_date, sum(quantity) AS units
    FROM sales JOIN products p USING (jan_code) GROUP BY ALL
), uptake AS (
    SELECT w.*, coalesce(sum(quantity), 0) AS units, count(DISTINCT location) AS stores,
        count(DISTINCT location) FILTER (first_there < week_start) AS repeat_stores
    FROM weeks w LEFT JOIN (
        SELECT *, min(sale_date) OVER (PARTITION BY jan_code, location) AS first_there FROM sales
    ) s ON s.jan_code = w.jan_code AND sale_date BETWEEN week_start AND week_start + 6
    GROUP BY ALL
)
SELECT jan_code, category_name, launch_date, week_no, units, stores, repeat_stores,
    units / (SELECT sum(c.units) FROM category_days c WHERE c.category_name = u.category_name
        AND sale_date BETWEEN week_start AND week_start + 6) AS category_share
FROM uptake u
