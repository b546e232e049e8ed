-- Reference SQL (top capacity) over views named like the tables; used to test the Spark job.
WITH ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
),
r AS (SELECT transaction_id, score, row_number() OVER (ORDER BY score DESC, transaction_id) AS rank, count(*) OVER () AS n
      FROM ls WHERE model_version = 'stacked_v7')
SELECT transaction_id, score, rank, rank <= greatest(1, round_even(n * CAST(0.02 AS DOUBLE), 0)) AS flagged FROM r
