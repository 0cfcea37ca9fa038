WITH RECURSIVE held AS (
    SELECT DISTINCT receipt, category_name FROM till_lines
    WHERE receipt IS NOT NULL AND quantity > 0 AND category_name <> ''
), chain AS (SELECT count(DISTINCT receipt) FROM held),
grown(receipt, categories, receipts) AS (
    SELECT DISTINCT receipt, []::VARCHAR[], (FROM chain) FROM held
    UNION ALL
    SELECT receipt, list_append(categories, category_name),
        count(*) OVER (PARTITION BY categories, category_name) AS holding
    FROM grown JOIN held USING (receipt)
    WHERE category_name > coalesce(categories[-1], '')
    QUALIFY holding >= 5 AND 500 * holding >= (FROM chain)
)
SELECT DISTINCT categories, len(categories)::INTEGER AS set_size, receipts,
    receipts / (FROM chain) AS support
FROM grown
WHERE set_size > 0
