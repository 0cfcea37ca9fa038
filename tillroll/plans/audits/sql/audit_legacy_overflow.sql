WITH days AS (
    SELECT location, sale_date, weekday, max(unit_price) AS max_unit_price,
        sum(if(is_target, unit_price::HUGEINT * amount, 0)) AS part,
        sum(unit_price::HUGEINT * amount) AS total
    FROM valid_lines GROUP BY ALL
)
SELECT location, sale_date, weekday,
    part::DECIMAL(38, 0) AS target_weight, total::DECIMAL(38, 0) AS total_weight,
    (((part + 2147483648) & 4294967295) - 2147483648)::INTEGER AS wrapped_target,
    (((total + 2147483648) & 4294967295) - 2147483648)::INTEGER AS wrapped_total,
    max_unit_price
FROM days
WHERE least(part, total) < -2147483648 OR greatest(part, total) > 2147483647
