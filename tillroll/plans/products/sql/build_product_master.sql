WITH usable AS (SELECT * FROM receipt_lines WHERE sale_date IS NOT NULL AND jan_code <> ''),
claims AS (
    SELECT jan_code, detail, value, sale_date, count(*) AS lines
    FROM (UNPIVOT usable ON item_name, maker, category_name INTO NAME detail VALUE value)
    WHERE value <> '' GROUP BY ALL
), chosen AS (
    SELECT jan_code, detail, first(value ORDER BY sale_date DESC, lines DESC, value) AS value
    FROM claims GROUP BY jan_code, detail
), details AS (
    SELECT jan_code, map(list(detail), list(value)) AS current FROM chosen GROUP BY jan_code
), products AS (
    SELECT jan_code, min(sale_date) AS first_sold, max(sale_date) AS last_sold,
        count(DISTINCT nullif(item_name, '')) AS name_count
    FROM usable GROUP BY jan_code
)
SELECT jan_code, current['item_name'] AS item_name, current['maker'] AS maker,
    current['category_name'] AS category_name, first_sold, last_sold, name_count
FROM products LEFT JOIN details USING (jan_code)
