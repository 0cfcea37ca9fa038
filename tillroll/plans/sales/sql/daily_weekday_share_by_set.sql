WITH usable AS (
    SELECT * FROM till_lines
    WHERE weekday BETWEEN 1 AND 7
        AND location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
), totals AS (
    SELECT location, sale_date, weekday, sum(amount) AS total,
        unnest((SELECT list(DISTINCT set_name) FROM category_sets)) AS set_name
    FROM usable GROUP BY location, sale_date, weekday
), parts AS (
    SELECT set_name, location, sale_date, weekday, sum(amount) AS part
    FROM usable JOIN (SELECT DISTINCT * FROM category_sets) USING (category_name) GROUP BY ALL
)
SELECT set_name, location, sale_date, weekday, coalesce(part, 0) / nullif(total, 0) AS daily_share,
    sum(coalesce(part, 0)) OVER w / nullif(sum(total) OVER w, 0) AS weekday_share
FROM totals LEFT JOIN parts USING (set_name, location, sale_date, weekday)
WINDOW w AS (PARTITION BY set_name, location, weekday)
