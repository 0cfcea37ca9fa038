WITH placed AS (
    SELECT location, quantity,
        time_bucket(INTERVAL 15 MINUTES, sold_at) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM till_lines
    WHERE category_name = 'おにぎり・おむすび'
        AND sold_at IS NOT NULL AND location IS NOT NULL AND quantity IS NOT NULL
)
SELECT location, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    sum(quantity)::BIGINT AS units
FROM placed
GROUP BY location, window_start
