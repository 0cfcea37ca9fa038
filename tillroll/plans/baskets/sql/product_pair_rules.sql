WITH bought AS (
    SELECT DISTINCT receipt, jan_code FROM till_lines
    WHERE receipt IS NOT NULL AND quantity > 0 AND jan_code <> ''
), counted AS (SELECT *, count(*) OVER (PARTITION BY jan_code) AS receipts FROM bought)
SELECT a.jan_code AS jan_code_a, b.jan_code AS jan_code_b, a.receipts AS receipts_a,
    b.receipts AS receipts_b, count(*) AS receipts_both,
    count(*) / a.receipts AS confidence_a_to_b, count(*) / b.receipts AS confidence_b_to_a,
    (SELECT count(DISTINCT receipt) FROM bought) * count(*) / (a.receipts * b.receipts) AS lift
FROM counted a JOIN counted b ON a.receipt = b.receipt AND a.jan_code < b.jan_code
GROUP BY a.jan_code, b.jan_code, a.receipts, b.receipts
HAVING count(*) >= 5
