SELECT * EXCLUDE (file_name, line_no, delivered_at, line_text, field_count, reason)
FROM inspected_lines
WHERE reason IS NULL
