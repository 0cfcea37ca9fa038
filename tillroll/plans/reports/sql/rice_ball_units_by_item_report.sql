SELECT item_name, sum(quantity)::BIGINT AS units, item_name || chr(9) || units AS report_line
FROM valid_lines
WHERE category_name = 'おにぎり・おむすび'
GROUP BY item_name
