WITH early AS (SELECT file_name FROM export_lines WHERE delivered_at < TIMESTAMP '2024-02-01')
SELECT date_trunc('month', sale_date)::DATE AS sale_month, location, count(*) AS line_count,
    count(*) FILTER (file_name NOT IN (FROM early)) AS added_lines,
    sum(quantity)::BIGINT AS units, sum(line_total)::BIGINT AS total_sales
FROM valid_lines
GROUP BY sale_month, location
