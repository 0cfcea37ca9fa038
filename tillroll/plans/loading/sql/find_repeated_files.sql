WITH files AS (
    SELECT file_name, count(*) AS line_count, min(delivered_at) AS delivered_at,
        list_sort(list(rtrim(ltrim(line_text, chr(65279)), chr(13)))) AS content
    FROM export_lines GROUP BY file_name
)
SELECT file_name, line_count,
    first_value(file_name) OVER (PARTITION BY content ORDER BY delivered_at, file_name)
        AS original_file,
    original_file <> file_name AS is_repeat
FROM files
