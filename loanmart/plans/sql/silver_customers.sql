-- uses: clean_attributes, financial_records
SELECT
    a.customer_id, a.snapshot_date, a.name, a.age, a.ssn, a.occupation,
    f.* EXCLUDE (origin, message_id, sent_at, customer_id, snapshot_date)
FROM clean_attributes a
LEFT JOIN (FROM financial_records WHERE origin = 'extract') f USING (customer_id, snapshot_date)
