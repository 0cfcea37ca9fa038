-- The valid export lines, with their revenue and target mark.
SELECT *, unit_price * quantity AS amount, category_name IN (FROM nutrition) AS is_target
FROM inspected_lines
WHERE reason IS NULL
