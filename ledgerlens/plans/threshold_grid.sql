-- Reference SQL (threshold grid) over views named like the tables; used to test the Spark job.
WITH ls AS (
  SELECT transaction_id, model_version, arg_max(score, scored_at) AS score
  FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score) GROUP BY 1, 2
),
s AS (SELECT score FROM ls WHERE model_version = 'stacked_v7'),
q AS (SELECT quantile_cont(score, [0.8, 0.8033728813559322, 0.8067457627118645, 0.8101186440677967, 0.8134915254237288, 0.8168644067796611, 0.8202372881355933, 0.8236101694915254, 0.8269830508474577, 0.8303559322033899, 0.833728813559322, 0.8371016949152543, 0.8404745762711865, 0.8438474576271187, 0.8472203389830508, 0.8505932203389831, 0.8539661016949153, 0.8573389830508474, 0.8607118644067797, 0.8640847457627119, 0.867457627118644, 0.8708305084745763, 0.8742033898305085, 0.8775762711864407, 0.8809491525423729, 0.8843220338983051, 0.8876949152542373, 0.8910677966101695, 0.8944406779661017, 0.8978135593220339, 0.9011864406779662, 0.9045593220338983, 0.9079322033898305, 0.9113050847457628, 0.9146779661016949, 0.9180508474576271, 0.9214237288135594, 0.9247966101694916, 0.9281694915254237, 0.9315423728813559, 0.9349152542372882, 0.9382881355932203, 0.9416610169491526, 0.9450338983050848, 0.9484067796610169, 0.9517796610169491, 0.9551525423728814, 0.9585254237288136, 0.9618983050847458, 0.965271186440678, 0.9686440677966102, 0.9720169491525423, 0.9753898305084746, 0.9787627118644068, 0.9821355932203389, 0.9855084745762712, 0.9888813559322034, 0.9922542372881356, 0.9956271186440677, 0.999]) AS qs FROM s)
SELECT DISTINCT 'candidate' AS kind, unnest(qs) AS threshold FROM q
UNION ALL SELECT 'capacity', quantile_cont(score, 0.98) FROM s
