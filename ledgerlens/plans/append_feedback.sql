-- Reference SQL (append feedback) over views named like the tables; used to test the Spark job.
SELECT DISTINCT feedback_id, transaction_id, lower(trim(verdict)) AS verdict, note, submitted_at
FROM analyst_feedback
WHERE lower(trim(verdict)) IN ('true_positive', 'false_positive', 'needs_review')
  AND transaction_id IN (SELECT transaction_id FROM bank_txns)
