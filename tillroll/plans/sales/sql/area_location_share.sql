WITH months AS (
    SELECT sale_month, area_type, location,
        sum(if(is_target, line_total, 0)) AS part, sum(line_total) AS total
    FROM till_lines
    WHERE location IS NOT NULL AND sale_date IS NOT NULL AND line_total IS NOT NULL
    GROUP BY ALL
)
SELECT sale_month, area_type, location, part / nullif(total, 0) AS location_share,
    sum(part) OVER w / nullif(sum(total) OVER w, 0) AS area_share
FROM months
WINDOW w AS (PARTITION BY sale_month, area_type)
