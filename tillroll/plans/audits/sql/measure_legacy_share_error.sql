WITH sums AS (
    SELECT location, sale_date, weekday,
        sum(if(is_target, amount, 0)) AS part, sum(amount) AS total,
        ((sum(if(is_target, unit_price::HUGEINT * amount, 0)) + 2147483648) & 4294967295)
            - 2147483648 AS wrapped_part,
        ((sum(unit_price::HUGEINT * amount) + 2147483648) & 4294967295)
            - 2147483648 AS wrapped_total
    FROM valid_lines GROUP BY ALL
), shares AS (
    SELECT location, wrapped_part / nullif(wrapped_total, 0) AS legacy,
        part / nullif(total, 0) AS actual, sum(part) OVER w / nullif(sum(total) OVER w, 0) AS usual
    FROM sums WINDOW w AS (PARTITION BY location, weekday)
)
SELECT location, count(*) AS days,
    count(*) FILTER (least(legacy, actual) < usual AND usual < greatest(legacy, actual))
        AS misleading_days,
    avg(abs(legacy - actual)) AS mean_error, max(abs(legacy - actual)) AS max_error
FROM shares
WHERE legacy + actual IS NOT NULL
GROUP BY location
