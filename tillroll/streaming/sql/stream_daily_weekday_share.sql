WITH days AS (
    SELECT location, sale_date, weekday, sum(if(is_target, amount, 0)) AS part, sum(amount) AS total
    FROM till_lines
    WHERE weekday BETWEEN 1 AND 7
        AND location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT location, sale_date, weekday, part / nullif(total, 0) AS daily_share,
    sum(part) OVER w / nullif(sum(total) OVER w, 0) AS weekday_share
FROM days
WINDOW w AS (PARTITION BY location, weekday)
