WITH days AS (
    SELECT DISTINCT location, sale_date FROM receipt_lines
    WHERE location IS NOT NULL AND sale_date IS NOT NULL
), fenced AS (
    SELECT location, sale_date, NULL AS fence FROM days
    UNION SELECT location, (SELECT min(sale_date) - 1 FROM days), 'before_first' FROM days
    UNION SELECT location, (SELECT max(sale_date) + 1 FROM days), 'after_last' FROM days
)
SELECT location, sale_date + 1 AS gap_start, lead(sale_date) OVER w - 1 AS gap_end,
    (lead(sale_date) OVER w - sale_date - 1)::INTEGER AS gap_days,
    coalesce(fence, lead(fence) OVER w, 'between') AS kind
FROM fenced
WINDOW w AS (PARTITION BY location ORDER BY sale_date)
QUALIFY gap_days > 0
