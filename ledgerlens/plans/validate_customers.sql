-- Reference SQL (validate customers) over views named like the tables; used to test the Spark job.
SELECT 'duplicate_customer_id' AS rule, count(*) - count(DISTINCT customer_id) AS n_violations FROM customer_profiles
UNION ALL SELECT 'null_customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_segment', count(*) FILTER (WHERE segment IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_home_country', count(*) FILTER (WHERE home_country IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_declared_risk_rating', count(*) FILTER (WHERE declared_risk_rating IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_peer_group', count(*) FILTER (WHERE peer_group IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_signup_date', count(*) FILTER (WHERE signup_date IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_relative_monthly_txn_rate', count(*) FILTER (WHERE relative_monthly_txn_rate IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_amount_mu', count(*) FILTER (WHERE amount_mu IS NULL) FROM customer_profiles
UNION ALL SELECT 'null_amount_sigma', count(*) FILTER (WHERE amount_sigma IS NULL) FROM customer_profiles
UNION ALL SELECT 'bad_segment', count(*) FILTER (WHERE segment IS NOT NULL AND segment NOT IN ('retail', 'sme', 'private_banking')) FROM customer_profiles
UNION ALL SELECT 'bad_rating', count(*) FILTER (WHERE declared_risk_rating IS NOT NULL AND declared_risk_rating NOT IN ('low', 'medium', 'high')) FROM customer_profiles
UNION ALL SELECT 'nonpositive_rate', count(*) FILTER (WHERE relative_monthly_txn_rate <= 0) FROM customer_profiles
UNION ALL SELECT 'nonpositive_sigma', count(*) FILTER (WHERE amount_sigma <= 0) FROM customer_profiles
