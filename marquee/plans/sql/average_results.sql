-- Both averages files as read back: build averages with throughput, cleaning without.
-- needs: run_averages, cleaning_run_averages
SELECT 'pipeline' AS source, parameter, value, execution_time, throughput FROM run_averages
UNION ALL
SELECT 'cleaning' AS source, parameter, value, execution_time, CAST(NULL AS DOUBLE) FROM cleaning_run_averages
