-- uses: csv_scan
SELECT
    target_table,
    CASE WHEN NOT contains(snapshot_date, '0000-') THEN
        TRY_CAST(regexp_extract(snapshot_date, '^[\s\v]*(\d{4}-\d\d-\d\d)[\s\v]*$', 1) AS DATE)
    END AS snapshot_date,
    count(*) AS row_count,
    count(DISTINCT upload_id) AS file_count
FROM csv_scan
WHERE upload_id IN (
    SELECT min(upload_id) FROM csv_uploads GROUP BY target_table, file_name, csv_text
)
GROUP BY 1, 2
