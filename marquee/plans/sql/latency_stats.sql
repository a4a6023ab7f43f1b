-- Latency mean and sample deviation per query and storage type.
SELECT query, storage_type, count(*) AS runs, avg(seconds) AS mean_seconds, stddev_samp(seconds) AS stddev_seconds
FROM query_timings WHERE seconds IS NOT NULL GROUP BY query, storage_type
