SELECT category_name, sum(quantity)::BIGINT AS units, 'onigiri' || chr(9) || units AS report_line
FROM valid_lines
WHERE category_name = 'おにぎり・おむすび'
GROUP BY category_name
