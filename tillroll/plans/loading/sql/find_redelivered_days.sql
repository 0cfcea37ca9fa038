WITH attributed AS (
    SELECT *, first_value(file_name) OVER (
        PARTITION BY location, sale_date ORDER BY delivered_at, file_name) AS first_file
    FROM valid_lines
)
SELECT location, sale_date, count(DISTINCT file_name) AS file_count, first_file,
    sum(line_total)::BIGINT AS total_sales,
    count(*) FILTER (file_name <> first_file) AS later_lines,
    (sum(line_total) FILTER (file_name <> first_file))::BIGINT AS later_sales
FROM attributed
WHERE location <> ''
GROUP BY location, sale_date, first_file
HAVING file_count > 1
