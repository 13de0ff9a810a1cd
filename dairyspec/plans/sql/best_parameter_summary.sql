-- Distribution of the chosen value per bucket and feature set, rounded half-even to 2 places.
SELECT run_id, model, time_group, feature_type, param, count(*)::BIGINT AS n,
  round_even(avg(best_value), 2) AS mean,
  CASE WHEN count(*) >= 2 THEN round_even(stddev_samp(best_value), 2) END AS sd,
  round_even(min(best_value), 2) AS min, round_even(max(best_value), 2) AS max,
  round_even(quantile_cont(best_value, 0.5), 2) AS median
FROM run_best_params
GROUP BY run_id, model, time_group, feature_type, param
