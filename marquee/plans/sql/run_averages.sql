-- Mean time and throughput of successful build-and-publish runs per setting.
SELECT parameter, value, count(*) AS runs, avg(execution_time) AS execution_time,
       avg(CASE WHEN execution_time > 0 AND row_count IS NOT NULL THEN row_count / execution_time ELSE 0.0 END) AS throughput
FROM (SELECT DISTINCT * FROM pipeline_runs)
WHERE success AND execution_time IS NOT NULL
GROUP BY parameter, value
