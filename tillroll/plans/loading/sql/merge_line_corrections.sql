SELECT * FROM corrected_lines
