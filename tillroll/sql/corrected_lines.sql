-- The sale lines once each line's latest correction is applied.
WITH latest AS (
    SELECT * FROM line_corrections
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT * EXCLUDE (correction_id, corrected_at, is_void), true AS is_corrected
FROM latest WHERE NOT is_void
UNION ALL
SELECT * EXCLUDE (received_at), false
FROM receipt_lines ANTI JOIN latest USING (line_id)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1
