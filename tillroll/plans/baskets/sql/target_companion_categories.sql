WITH bought AS (
    SELECT *, bool_or(is_target) OVER (PARTITION BY receipt) AS has_target
    FROM till_lines WHERE receipt IS NOT NULL AND quantity > 0
), areas AS (
    SELECT area_type, count(DISTINCT receipt) FILTER (has_target) / count(DISTINCT receipt) AS rate
    FROM bought GROUP BY area_type
)
SELECT area_type, category_name, count(DISTINCT receipt) AS receipts,
    count(DISTINCT receipt) FILTER (has_target) AS with_target,
    with_target / receipts AS confidence, confidence / nullif(rate, 0) AS lift
FROM bought JOIN areas USING (area_type)
WHERE category_name IS NOT NULL AND NOT is_target
GROUP BY area_type, category_name, rate
