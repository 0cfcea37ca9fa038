WITH products AS (
    SELECT jan_code, sum(line_total)::BIGINT AS sales
    FROM receipt_lines WHERE jan_code <> '' GROUP BY jan_code HAVING sales > 0
), ranked AS (
    SELECT *, row_number() OVER w AS sales_rank, sum(sales) OVER w AS so_far,
        sum(sales) OVER () AS total
    FROM products WINDOW w AS (ORDER BY sales DESC, jan_code)
)
SELECT jan_code, sales, sales_rank, so_far / total AS cumulative_share,
    CASE WHEN 100 * (so_far - sales) < 80 * total THEN 'A'
        WHEN 100 * (so_far - sales) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
