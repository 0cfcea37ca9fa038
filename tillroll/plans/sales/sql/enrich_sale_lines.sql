SELECT line_id, location, sale_date, weekday, category_name, line_total, amount, is_target,
    if(weekday BETWEEN 1 AND 7, '月火水木金土日'[weekday], NULL) AS weekday_label
FROM till_lines
