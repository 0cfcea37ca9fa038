SELECT file_name, line_no, line_text, field_count, reason
FROM inspected_lines
WHERE reason IS NOT NULL
