SELECT jan_code,
    CASE
        WHEN coalesce(jan_code, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(jan_code, '[0-9]+') THEN 'bad_characters'
        WHEN length(jan_code) NOT IN (8, 13) THEN 'bad_length'
        WHEN list_sum([
            try_cast(jan_code[-i] AS INTEGER) * if(i % 2 = 0, 3, 1)
            FOR i IN generate_series(1, length(jan_code))
        ]) % 10 <> 0 THEN 'bad_check_digit'
    END AS problem,
    count(*) AS line_count, count(DISTINCT location) AS location_count,
    coalesce(sum(line_total), 0)::BIGINT AS total_sales
FROM receipt_lines
WHERE problem IS NOT NULL
GROUP BY jan_code
