WITH days AS (
    SELECT location, sum(if(is_target, amount, 0)) AS sales,
        isodow(sale_date) = 7 OR sale_date IN (SELECT holiday_date FROM holiday_dates) AS is_holiday
    FROM till_lines
    WHERE location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY location, sale_date
)
SELECT location, count(*) FILTER (is_holiday) AS holiday_days,
    count(*) FILTER (NOT is_holiday) AS other_days,
    avg(sales) FILTER (is_holiday) AS holiday_mean,
    avg(sales) FILTER (NOT is_holiday) AS other_mean,
    holiday_mean / nullif(other_mean, 0) AS uplift
FROM days
GROUP BY location
