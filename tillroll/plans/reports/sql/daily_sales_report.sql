SELECT location, sale_date, weekday, '月火水木金土日'[weekday] AS weekday_label, holiday_flag,
    sum(amount)::BIGINT AS sales,
    concat_ws(chr(9), strftime(sale_date, '%Y/%m/%d') || ' (' || weekday_label || ')',
        holiday_flag, location, sales) AS report_line
FROM valid_lines
WHERE is_target AND location = 'オフィス街1'
GROUP BY location, sale_date, weekday, holiday_flag
