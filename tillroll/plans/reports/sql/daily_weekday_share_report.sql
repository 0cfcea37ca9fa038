WITH days AS (
    SELECT location, sale_date, weekday,
        sum(if(is_target, amount, 0)) / nullif(sum(amount), 0) AS daily_share
    FROM valid_lines GROUP BY ALL
), weekdays AS (
    SELECT location, weekday,
        sum(if(is_target, amount, 0)) / nullif(sum(amount), 0) AS weekday_share
    FROM valid_lines GROUP BY ALL
)
SELECT * FROM days JOIN weekdays USING (location, weekday)
