-- uses: typed_ledger_rows
SELECT
    sent_date,
    count(*) AS deliveries,
    count(DISTINCT message_id) AS messages,
    count(DISTINCT message_id) FILTER (snapshot_date IS NULL) AS undated_messages,
    count(DISTINCT message_id) FILTER (snapshot_date < date_trunc('month', sent_date))
        AS late_messages,
    max(sent_date - snapshot_date)::INT AS max_lag_days
FROM (SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS sent_date FROM typed_ledger_rows)
WHERE origin = 'feed'
GROUP BY ALL
