WITH days AS (
    SELECT location, sale_date, sum(if(is_target, amount, 0)) AS taken
    FROM till_lines
    WHERE location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT location,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY location
)
SELECT location, sale_date, coalesce(taken, 0)::BIGINT AS sales,
    avg(sales) OVER (PARTITION BY location ORDER BY sale_date ROWS 6 PRECEDING) AS mean_7_days,
    (sum(sales) OVER (PARTITION BY location, last_day(sale_date) ORDER BY sale_date))::BIGINT
        AS month_to_date
FROM calendar LEFT JOIN days USING (location, sale_date)
