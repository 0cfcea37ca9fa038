WITH visits AS (
    SELECT location, coalesce(sum(line_total), 0) AS value,
        bool_or(is_target AND quantity > 0) IS TRUE AS has_target
    FROM till_lines WHERE receipt IS NOT NULL GROUP BY location, receipt
)
SELECT location, count(*) AS receipts, count(*) FILTER (has_target) AS target_receipts,
    target_receipts / receipts AS attach_rate, avg(value) FILTER (has_target) AS mean_value_with,
    avg(value) FILTER (NOT has_target) AS mean_value_without
FROM visits
GROUP BY location
