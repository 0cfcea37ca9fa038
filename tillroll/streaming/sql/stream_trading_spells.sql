WITH instants AS (
    SELECT location, sold_at, count(*) AS lines, coalesce(sum(line_total), 0) AS sales,
        date_diff('second', lag(sold_at) OVER (PARTITION BY location ORDER BY sold_at), sold_at)
            AS pause
    FROM till_lines
    WHERE sold_at IS NOT NULL AND location IS NOT NULL
    GROUP BY location, sold_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY location ORDER BY sold_at) AS spell
    FROM instants
)
SELECT location, min(sold_at) AS spell_start, max(sold_at) AS spell_end,
    sum(lines)::BIGINT AS line_count, sum(sales)::BIGINT AS total_sales,
    max(pause) FILTER (pause > 1800) AS silence_before
FROM numbered
GROUP BY location, spell
