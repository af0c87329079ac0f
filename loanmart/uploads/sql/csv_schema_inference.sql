-- uses: upload_files, good_upload_records
WITH names AS (
    SELECT upload_id, header, unnest(list_distinct(header)) AS column_name
    FROM upload_files
    WHERE missing_columns = ''
), fields AS (
    SELECT
        upload_id, column_name, record_no,
        list_position(header, column_name) AS column_no,
        regexp_replace(cells[column_no], '^[\s\v]+|[\s\v]+$', '', 'g') AS cell,
        regexp_extract(cell, '^[+-]?\d+$') AS digits,
        TRY_CAST(regexp_extract(cell, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM names LEFT JOIN good_upload_records USING (upload_id)
)
SELECT
    upload_id, column_name, column_no,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(digits AS INT)) THEN 'int'
        WHEN count(TRY_CAST(digits AS BIGINT)) THEN 'bigint'
        WHEN count_if(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        WHEN count_if(year(day) > 0) THEN 'date'
        ELSE 'string'
    END AS inferred_type,
    count(record_no) - count(cell) AS empty_cells
FROM fields
GROUP BY ALL
