-- Both run logs stacked by column name.
SELECT test_id, parameter, value, execution_time, row_count, success, table_name,
       CAST(NULL AS BIGINT) AS rows, CAST(NULL AS DOUBLE) AS sample_fraction
FROM pipeline_runs
UNION ALL
SELECT test_id, parameter, value, execution_time, CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN), CAST(NULL AS VARCHAR),
       rows, sample_fraction
FROM cleaning_runs
