-- Reference SQL (lookup by key) over views named like the tables; used to test the Spark job.
WITH keys AS (SELECT DISTINCT transaction_id FROM analyst_feedback),
led AS (SELECT DISTINCT * FROM bank_txns WHERE transaction_id IN (SELECT transaction_id FROM keys)),
cd AS (SELECT DISTINCT * FROM customer_profiles),
firstc AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY segment NULLS FIRST, home_country NULLS FIRST,
      declared_risk_rating NULLS FIRST, peer_group NULLS FIRST, signup_date NULLS FIRST, relative_monthly_txn_rate NULLS FIRST,
      amount_mu NULLS FIRST, amount_sigma NULLS FIRST) AS rn FROM cd) WHERE rn = 1
)
SELECT led.transaction_id, led.customer_id, led.amount, firstc.segment, firstc.peer_group, p.peer_median, p.peer_mad
FROM led LEFT JOIN firstc USING (customer_id) LEFT JOIN stored_peer_stats p ON p.peer_group = firstc.peer_group
