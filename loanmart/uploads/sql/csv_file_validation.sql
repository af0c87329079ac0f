-- uses: upload_files, good_upload_records
SELECT
    upload_id,
    coalesce(missing_columns = '', false) AS accepted,
    missing_columns,
    coalesce(good, 0) AS good_records,
    len(records) - good_records AS bad_records
FROM upload_files
LEFT JOIN (SELECT upload_id, count(*) AS good FROM good_upload_records GROUP BY ALL)
    USING (upload_id)
