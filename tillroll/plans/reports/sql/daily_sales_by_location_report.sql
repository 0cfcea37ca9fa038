WITH labelled(location, label) AS (
    VALUES ('オフィス街1', 'Office1'), ('オフィス街4', 'Office4'), ('駅前3', 'Station3'),
        ('ロードサイド1', 'RoadSide1')
)
SELECT label, location, sale_date, weekday, '月火水木金土日'[weekday] AS weekday_label, holiday_flag,
    sum(amount)::BIGINT AS sales,
    concat_ws(chr(9), strftime(sale_date, '%Y/%m/%d') || ' (' || weekday_label || ')',
        holiday_flag, location, sales) AS report_line
FROM valid_lines JOIN labelled USING (location)
WHERE is_target
GROUP BY label, location, sale_date, weekday, holiday_flag
