WITH days AS (
    SELECT location, sale_date, weekday, sum(if(is_target, amount, 0)) AS part,
        sum(amount) AS total, part / total AS daily_share
    FROM till_lines
    WHERE weekday BETWEEN 1 AND 7
        AND location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY location, sale_date, weekday
    HAVING total > 0
), weekdays AS (
    SELECT location, weekday, sum(part) / sum(total) AS weekday_share,
        stddev_samp(daily_share) AS deviation
    FROM days GROUP BY ALL
    HAVING count(*) >= 8 AND count(DISTINCT daily_share) > 1
)
SELECT location, sale_date, weekday, daily_share, weekday_share,
    (daily_share - weekday_share) / deviation AS score
FROM days JOIN weekdays USING (location, weekday)
WHERE abs(score) > 3
