-- Mean time and throughput of cleaning runs per setting.
SELECT parameter, value, count(*) AS runs, avg(execution_time) AS execution_time,
       avg(CASE WHEN execution_time > 0 AND rows IS NOT NULL THEN rows / execution_time ELSE 0.0 END) AS throughput
FROM (SELECT DISTINCT * FROM cleaning_runs)
WHERE execution_time IS NOT NULL
GROUP BY parameter, value
