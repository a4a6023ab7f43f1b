-- Mean query time on ssd and hdd side by side, and their ratio.
SELECT query, ssd_time, hdd_time, CASE WHEN ssd_time > 0 THEN hdd_time / ssd_time ELSE 0.0 END AS speedup
FROM (SELECT query,
             coalesce(avg(seconds) FILTER (WHERE storage_type = 'ssd'), 0.0) AS ssd_time,
             coalesce(avg(seconds) FILTER (WHERE storage_type = 'hdd'), 0.0) AS hdd_time
      FROM query_timings GROUP BY query)
