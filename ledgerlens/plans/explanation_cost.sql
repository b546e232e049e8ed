-- Reference SQL (explanation cost) over views named like the tables; used to test the Spark job.
WITH priced AS (
  SELECT r.model, r.input_tokens, r.output_tokens,
         coalesce(r.input_tokens * p.usd_per_million_input / 1e6, 0) + coalesce(r.output_tokens * p.usd_per_million_output / 1e6, 0) AS cost
  FROM explanation_replies r LEFT JOIN generator_prices p USING (model)
)
SELECT model, count(*) AS n_replies, sum(input_tokens) AS input_tokens, sum(output_tokens) AS output_tokens, sum(cost) AS cost_usd
FROM priced GROUP BY 1
UNION ALL
SELECT 'all', count(*), sum(input_tokens), sum(output_tokens), sum(cost) FROM priced
