WITH labelled(location, label) AS (
    VALUES ('オフィス街1', 'Office1'), ('オフィス街4', 'Office4'), ('駅前3', 'Station3'),
        ('ロードサイド1', 'RoadSide1')
), prices AS (
    SELECT sum(amount) AS sales, nullif(sum(quantity), 0) AS units
    FROM valid_lines WHERE is_target GROUP BY location
), figures(report, lines, figure) AS (
    SELECT 'rice_ball_units', 1, sum(quantity)::DOUBLE
    FROM valid_lines WHERE category_name = 'おにぎり・おむすび' GROUP BY category_name
    UNION ALL
    SELECT 'average_unit_price', 1,
        sign(sales * units) * ((200 * abs(sales) + abs(units)) // (2 * abs(units))) / 100
    FROM prices
    UNION ALL
    SELECT 'total_sales', 1, sum(line_total) FROM valid_lines GROUP BY location
    UNION ALL
    SELECT 'daily_weekday_share', count(DISTINCT sale_date),
        count(DISTINCT sale_date) * sum(if(is_target, amount, 0)) / nullif(sum(amount), 0)
    FROM valid_lines GROUP BY location, weekday
    UNION ALL
    SELECT label, 1, sum(amount) FROM valid_lines JOIN labelled USING (location)
    WHERE is_target GROUP BY label, sale_date, weekday, holiday_flag
    UNION ALL
    SELECT label, 0, 0 FROM labelled
    UNION ALL
    SELECT unnest(['rice_ball_units', 'average_unit_price', 'total_sales', 'daily_weekday_share']),
        0, 0
)
SELECT report, sum(lines)::BIGINT AS line_count, sum(figure) AS control_total
FROM figures GROUP BY report
