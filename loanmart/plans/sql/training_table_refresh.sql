-- uses: ledger_feed_merge, feature_store_upsert, labeled_features
WITH months AS (
    FROM ledger_feed_merge
    WHERE loan_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY loan_id, snapshot_date ORDER BY
            overdue_amt DESC, customer_id DESC NULLS LAST, loan_start_date DESC NULLS LAST,
            tenure DESC, installment_num DESC, loan_amt DESC, due_amt DESC, paid_amt DESC,
            balance DESC
    )
), labeled AS (
    FROM months
    WHERE mob = 6
    QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY loan_id)
), versions AS (
    SELECT DISTINCT ON (customer_id, snapshot_date) *
    FROM feature_store_upsert
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
), rebuilt AS (
    SELECT
        l.loan_id, l.customer_id, l.loan_start_date, l.snapshot_date AS label_date,
        if(l.dpd >= 30, 1, 0) AS label, v.snapshot_date AS feature_date,
        v.* EXCLUDE (customer_id, snapshot_date)
    FROM labeled l
    LEFT JOIN versions v ON v.customer_id = l.customer_id AND v.snapshot_date <= l.loan_start_date
    QUALIFY 1 = row_number() OVER (PARTITION BY l.loan_id ORDER BY v.snapshot_date DESC)
)
SELECT
    *,
    CASE
        WHEN loan_id NOT IN (SELECT loan_id FROM labeled_features) THEN 'added'
        WHEN loan_id IN (SELECT loan_id FROM (FROM rebuilt EXCEPT FROM labeled_features))
            THEN 'changed'
        ELSE 'same'
    END AS change_kind
FROM rebuilt
