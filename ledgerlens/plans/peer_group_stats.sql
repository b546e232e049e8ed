-- Reference SQL (peer group statistics) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
model AS (SELECT * FROM clean WHERE amount > 0 AND lower(trim(channel)) IN ('online', 'card', 'atm', 'branch', 'wire')
          AND lower(trim(direction)) IN ('debit', 'credit')),
cd AS (SELECT DISTINCT * FROM customer_profiles),
cust AS (SELECT * FROM cd WHERE customer_id IN (SELECT customer_id FROM cd GROUP BY 1 HAVING count(*) = 1)),
g AS (SELECT cust.peer_group, model.amount FROM model JOIN cust USING (customer_id) WHERE cust.peer_group IS NOT NULL),
m AS (SELECT peer_group, median(amount) AS med FROM g GROUP BY 1)
SELECT g.peer_group, any_value(m.med) AS peer_median, median(abs(g.amount - m.med)) AS peer_mad
FROM g JOIN m USING (peer_group) GROUP BY 1
