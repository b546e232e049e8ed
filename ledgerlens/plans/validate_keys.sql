-- Reference SQL (validate keys) over views named like the tables; used to test the Spark job.
SELECT 'txn_id_repeats' AS "check", count(*) - count(DISTINCT transaction_id) AS n_violations FROM bank_txns
UNION ALL SELECT 'customer_id_repeats', count(*) - count(DISTINCT customer_id) FROM customer_profiles
UNION ALL SELECT 'orphan_txn_customer', count(*) FROM bank_txns WHERE customer_id NOT IN (SELECT customer_id FROM customer_profiles)
UNION ALL SELECT 'orphan_score', count(*) FROM model_scores WHERE transaction_id NOT IN (SELECT transaction_id FROM bank_txns)
UNION ALL SELECT 'orphan_feedback', count(*) FROM analyst_feedback WHERE transaction_id NOT IN (SELECT transaction_id FROM bank_txns)
UNION ALL SELECT 'orphan_reply', count(*) FROM explanation_replies WHERE transaction_id NOT IN (SELECT transaction_id FROM bank_txns)
UNION ALL SELECT 'score_pair_repeats', count(*) - (SELECT count(*) FROM (SELECT DISTINCT transaction_id, model_version FROM model_scores)) FROM model_scores
