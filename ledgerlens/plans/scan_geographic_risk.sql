-- Reference SQL (scan geographic risk) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1))
SELECT customer_id, upper(trim(counterparty_country)) AS counterparty_country, count(*) AS n_wires,
       sum(amount) AS total_amount, count(*) FILTER (WHERE lower(trim(direction)) = 'debit') AS n_debits,
       count(*) FILTER (WHERE lower(trim(direction)) = 'credit') AS n_credits
FROM clean WHERE lower(trim(channel)) = 'wire' AND upper(trim(counterparty_country)) IN ('KY', 'PA', 'MT', 'CY')
GROUP BY 1, 2
