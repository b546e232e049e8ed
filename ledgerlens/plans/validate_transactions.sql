-- Reference SQL (validate transactions) over views named like the tables; used to test the Spark job.
SELECT 'duplicate_transaction_id' AS rule, count(*) - count(DISTINCT transaction_id) AS n_violations FROM bank_txns
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount IS NULL) FROM bank_txns
UNION ALL SELECT 'nonpositive_amount', count(*) FILTER (WHERE amount <= 0) FROM bank_txns
UNION ALL SELECT 'bad_direction', count(*) FILTER (WHERE direction IS NULL OR direction NOT IN ('debit', 'credit')) FROM bank_txns
UNION ALL SELECT 'bad_channel', count(*) FILTER (WHERE channel IS NULL OR channel NOT IN ('online', 'card', 'atm', 'branch', 'wire')) FROM bank_txns
UNION ALL SELECT 'null_counterparty_id', count(*) FILTER (WHERE counterparty_id IS NULL) FROM bank_txns
UNION ALL SELECT 'null_counterparty_country', count(*) FILTER (WHERE counterparty_country IS NULL) FROM bank_txns
UNION ALL SELECT 'null_is_cross_border', count(*) FILTER (WHERE is_cross_border IS NULL) FROM bank_txns
UNION ALL SELECT 'typology_without_label', count(*) FILTER (WHERE typology IS NOT NULL AND is_anomalous = false) FROM bank_txns
UNION ALL SELECT 'label_without_typology', count(*) FILTER (WHERE is_anomalous = true AND typology IS NULL) FROM bank_txns
UNION ALL SELECT 'bad_typology', count(*) FILTER (WHERE typology IS NOT NULL AND typology NOT IN ('structuring', 'layering', 'round_amount', 'velocity_spike', 'peer_deviation', 'geographic_risk')) FROM bank_txns
