WITH stores AS (
    SELECT location, count(*) AS n, count(*) FILTER (received_at::DATE > sale_date) AS late_lines,
        list_sort(list(date_diff('second', sold_at, date_trunc('second', received_at)))) AS delays
    FROM first_deliveries
    WHERE location IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY location
)
SELECT location, n AS line_count, late_lines, delays[(n + 1) // 2] AS median_delay,
    delays[(99 * n + 99) // 100] AS p99_delay, delays[n] AS max_delay
FROM stores
