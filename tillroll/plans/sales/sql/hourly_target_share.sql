WITH hours AS (
    SELECT location, (holiday_flag = '1') IS TRUE AS is_holiday, hour,
        sum(if(is_target, amount, 0))::BIGINT AS target_sales, sum(amount)::BIGINT AS total_sales
    FROM till_lines
    WHERE location IS NOT NULL AND amount IS NOT NULL AND hour BETWEEN 0 AND 23
    GROUP BY ALL
)
SELECT *, target_sales / nullif(total_sales, 0) AS hour_share,
    sum(target_sales) OVER w / nullif(sum(total_sales) OVER w, 0) AS all_day_share
FROM hours
WINDOW w AS (PARTITION BY location, is_holiday)
