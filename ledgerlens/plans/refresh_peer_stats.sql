-- Reference SQL (refresh peer stats) over views named like the tables; used to test the Spark job.
WITH d AS (SELECT DISTINCT * FROM bank_txns),
clean AS (SELECT * FROM d WHERE transaction_id IN (SELECT transaction_id FROM d GROUP BY 1 HAVING count(*) = 1)),
cd AS (SELECT DISTINCT * FROM customer_profiles),
cust AS (SELECT * FROM cd WHERE customer_id IN (SELECT customer_id FROM cd GROUP BY 1 HAVING count(*) = 1)),
g AS (SELECT cust.peer_group, clean.amount FROM clean JOIN cust USING (customer_id)
      WHERE cust.peer_group IS NOT NULL AND clean.amount IS NOT NULL),
m AS (SELECT peer_group, median(amount) AS med FROM g GROUP BY 1),
fresh AS (SELECT g.peer_group, any_value(m.med) AS peer_median, median(abs(g.amount - m.med)) AS peer_mad
          FROM g JOIN m USING (peer_group) GROUP BY 1)
SELECT peer_group, peer_median, peer_mad, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at, true AS refreshed FROM fresh
UNION ALL
SELECT peer_group, peer_median, peer_mad, updated_at, false FROM stored_peer_stats
WHERE peer_group NOT IN (SELECT peer_group FROM fresh)
