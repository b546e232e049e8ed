-- Reference SQL (amount histogram) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
r AS (SELECT amount FROM clean WHERE typology = 'structuring' AND amount > 0),
lh AS (SELECT min(amount) AS lo, max(amount) AS hi, (max(amount) - min(amount)) / 40.0 AS w FROM r),
g AS (SELECT amount, lo, hi, w, floor((amount - lo) / w) + 1 AS guess FROM r, lh),
b AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(greatest(
    CASE WHEN amount < lo + (guess - 1) * w THEN guess - 1 WHEN amount >= lo + guess * w THEN guess + 1 ELSE guess END,
    1), 40) END AS bin FROM g
),
c AS (SELECT CAST(bin AS INTEGER) AS bin, count(*) AS n FROM b GROUP BY 1),
frame AS (SELECT CAST(unnest(generate_series(1, 40)) AS INTEGER) AS bin)
SELECT frame.bin, lo + (frame.bin - 1) * w AS bin_low, lo + frame.bin * w AS bin_high, coalesce(c.n, 0) AS n
FROM frame CROSS JOIN lh LEFT JOIN c USING (bin)
