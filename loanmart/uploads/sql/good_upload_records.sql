-- The well-formed records of all uploads, accepted or not, with their unquoted cells.
-- uses: upload_files
WITH numbered AS (
    SELECT upload_id, header, generate_subscripts(records, 1) AS record_no, unnest(records) AS line
    FROM upload_files
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1) AS fields
    FROM numbered
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+')
)
SELECT
    upload_id,
    record_no::INT AS record_no,
    [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '') FOR f IN fields] AS cells
FROM split
WHERE len(fields) = len(header)
