-- Mean and max importance per model, bucket and wavenumber.
SELECT model, time_group, wavenumber, count(*)::BIGINT AS fits, avg(importance) AS mean, max(importance) AS max
FROM run_importance GROUP BY model, time_group, wavenumber
