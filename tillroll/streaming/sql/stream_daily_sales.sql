SELECT label, location, sale_date, weekday, '月火水木金土日'[weekday] AS weekday_label,
    coalesce(holiday_flag, '') AS holiday_flag, sum(amount)::BIGINT AS sales
FROM till_lines JOIN location_labels USING (location)
WHERE is_target AND weekday BETWEEN 1 AND 7 AND sale_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
