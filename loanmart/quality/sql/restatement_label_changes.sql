-- uses: gold_labels, snapshot_overwrite
WITH earlier AS (
    SELECT loan_id, snapshot_date, max(label) AS old_label FROM gold_labels GROUP BY ALL
), later AS (
    SELECT loan_id, snapshot_date, max(if(dpd >= 30, 1, 0)) AS new_label
    FROM snapshot_overwrite
    WHERE mob = 6
    GROUP BY ALL
)
SELECT
    *,
    if(old_label IS NULL, 'added', if(new_label IS NULL, 'removed', 'flipped')) AS change_kind
FROM earlier FULL JOIN later USING (loan_id, snapshot_date)
WHERE loan_id IS NOT NULL AND old_label IS DISTINCT FROM new_label
