-- Reference SQL (scan layering) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
cr AS (SELECT * FROM clean WHERE lower(trim(direction)) = 'credit'),
db AS (SELECT * FROM clean WHERE lower(trim(direction)) = 'debit')
SELECT cr.transaction_id AS credit_id, cr.customer_id, cr.amount AS credit_amount, count(*) AS n_debits,
       sum(db.amount) AS debit_total, max(db."timestamp") AS last_debit_ts
FROM cr JOIN db ON cr.customer_id = db.customer_id
  AND db."timestamp" >= cr."timestamp" + INTERVAL 1 HOUR AND db."timestamp" <= cr."timestamp" + INTERVAL 36 HOUR
GROUP BY cr.transaction_id, cr.customer_id, cr.amount
HAVING count(*) BETWEEN 2 AND 4 AND sum(db.amount) >= 0.75 * cr.amount AND sum(db.amount) <= 0.98 * cr.amount
