SELECT *, count(*) OVER (PARTITION BY line_id) AS deliveries
FROM receipt_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
