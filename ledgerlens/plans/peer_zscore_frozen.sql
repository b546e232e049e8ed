-- Reference SQL (peer zscore frozen) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
cd AS (SELECT DISTINCT * FROM customer_profiles),
cust AS (SELECT * FROM cd WHERE customer_id IN (SELECT customer_id FROM cd GROUP BY 1 HAVING count(*) = 1))
SELECT clean.transaction_id, cust.peer_group,
       CASE WHEN p.peer_mad IS NULL OR p.peer_mad = 0 OR p.peer_median IS NULL THEN 0.0
            ELSE (clean.amount - p.peer_median) / (1.4826 * p.peer_mad) END AS peer_zscore
FROM clean LEFT JOIN cust USING (customer_id) LEFT JOIN stored_peer_stats p ON p.peer_group = cust.peer_group
