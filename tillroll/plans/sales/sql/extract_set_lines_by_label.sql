SELECT label, receipt_lines.* EXCLUDE (received_at)
FROM receipt_lines JOIN location_labels USING (location)
WHERE category_name IN (SELECT category_name FROM category_sets WHERE set_name = 'ready_meals')
