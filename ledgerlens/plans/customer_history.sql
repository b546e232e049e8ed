-- Reference SQL (customer history) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1))
SELECT row_number() OVER (ORDER BY "timestamp", transaction_id) AS seq, transaction_id, "timestamp", amount, direction,
       channel, counterparty_id
FROM clean WHERE customer_id = 'C0000000000'
