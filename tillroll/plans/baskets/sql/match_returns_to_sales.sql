SELECT r.line_id AS return_line_id, r.location, r.jan_code, s.line_id AS sale_line_id,
    date_diff('second', s.sold_at, r.sold_at) AS elapsed_seconds
FROM (FROM first_deliveries WHERE quantity < 0) r
LEFT JOIN (FROM first_deliveries WHERE quantity > 0 AND jan_code <> '') s
    ON s.location = r.location AND s.jan_code = r.jan_code AND s.unit_price = r.unit_price
    AND s.sold_at BETWEEN r.sold_at - INTERVAL 30 DAYS AND r.sold_at
QUALIFY row_number() OVER (PARTITION BY r.line_id ORDER BY s.sold_at DESC, s.line_id DESC) = 1
