WITH sale_columns AS (SELECT * EXCLUDE (line_id, received_at) FROM receipt_lines),
profiles AS (
    SELECT struct_pack(
        null_rows := count(*) - count(COLUMNS(*)),
        empty_rows := count(if(COLUMNS(*)::VARCHAR = '', 1, NULL)),
        distinct_values := count(DISTINCT COLUMNS(*)),
        min_value := min(COLUMNS(*))::VARCHAR,
        max_value := max(COLUMNS(*))::VARCHAR,
        max_length :=
            max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))::INTEGER
    ) AS "\0"
    FROM sale_columns
)
SELECT field_name, unnest(profile)
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME field_name VALUE profile)
