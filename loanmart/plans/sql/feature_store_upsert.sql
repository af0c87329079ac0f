-- uses: clean_attributes, financial_records
WITH latest AS (
    FROM financial_records
    WHERE origin = 'feed'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, snapshot_date ORDER BY sent_at DESC, message_id DESC
    )
), updated AS (
    FROM latest
    UNION ALL
    FROM (FROM financial_records WHERE origin = 'extract')
    ANTI JOIN latest USING (customer_id, snapshot_date)
)
SELECT
    a.customer_id, a.snapshot_date, a.age,
    f.* EXCLUDE (
        origin, message_id, sent_at, customer_id, snapshot_date, type_of_loan, credit_mix,
        credit_history_age, payment_of_min_amount, payment_behaviour, years, months
    )
FROM clean_attributes a LEFT JOIN updated f USING (customer_id, snapshot_date)
