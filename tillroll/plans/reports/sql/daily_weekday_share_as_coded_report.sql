WITH days AS (
    SELECT location, sale_date, weekday,
        ((sum(if(is_target, unit_price::HUGEINT * amount, 0)) + 2147483648) & 4294967295)
            - 2147483648 AS part,
        ((sum(unit_price::HUGEINT * amount) + 2147483648) & 4294967295) - 2147483648 AS total
    FROM valid_lines GROUP BY ALL
), weekdays AS (
    SELECT location, weekday,
        sum(if(is_target, wrapped, 0)) / nullif(sum(wrapped), 0) AS weekday_share
    FROM (SELECT *, ((amount + 2147483648) & 4294967295) - 2147483648 AS wrapped FROM valid_lines)
    GROUP BY ALL
)
SELECT location, sale_date, weekday, part / nullif(total, 0) AS daily_share, weekday_share
FROM days JOIN weekdays USING (location, weekday)
