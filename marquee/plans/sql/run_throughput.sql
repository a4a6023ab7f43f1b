-- Rows per second of every timed build-and-publish run.
SELECT test_id, parameter, value, execution_time, row_count, success, CASE WHEN execution_time > 0 AND row_count IS NOT NULL THEN row_count / execution_time ELSE 0.0 END AS throughput
FROM pipeline_runs
