-- The earliest row of each line in the till feed.
SELECT * FROM till_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
