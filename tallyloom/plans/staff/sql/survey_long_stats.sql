SELECT measure, family, count(value_num) AS value_count, avg(value_num) AS mean_value,
       stddev_samp(value_num) AS std_value, min(value_num) AS min_value, quantile_cont(value_num, 0.25) AS q1,
       quantile_cont(value_num, 0.5) AS q2, quantile_cont(value_num, 0.75) AS q3, max(value_num) AS max_value
FROM ${survey_melt}
WHERE measure <> 'climate'
GROUP BY ALL
