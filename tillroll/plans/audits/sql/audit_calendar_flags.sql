WITH judged AS (
    SELECT *, isodow(sale_date)::INTEGER AS expected_weekday,
        if(isodow(sale_date) = 7 OR sale_date IN (SELECT holiday_date FROM holiday_dates), '1', '')
            AS expected_flag
    FROM receipt_lines WHERE location IS NOT NULL AND sale_date IS NOT NULL
)
SELECT location, sale_date, expected_weekday, expected_flag, count(*) AS line_count,
    count(*) FILTER (weekday IS DISTINCT FROM expected_weekday) AS wrong_weekday_lines,
    count(*) FILTER (holiday_flag IS DISTINCT FROM expected_flag) AS wrong_flag_lines
FROM judged
GROUP BY ALL
HAVING wrong_weekday_lines + wrong_flag_lines > 0
