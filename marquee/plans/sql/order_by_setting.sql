-- Tried values of each setting ranked by size.
SELECT parameter, value,
       CAST(row_number() OVER (PARTITION BY parameter ORDER BY size IS NULL, size, value) AS INTEGER) AS setting_rank
FROM (
    SELECT parameter, value,
           CASE WHEN lower(regexp_extract(value, '^([0-9]+(\.[0-9]+)?)([mMgG]?)$', 3)) = 'g'
                THEN TRY_CAST(NULLIF(regexp_extract(value, '^([0-9]+(\.[0-9]+)?)([mMgG]?)$', 1), '') AS DOUBLE) * 1024
                ELSE TRY_CAST(NULLIF(regexp_extract(value, '^([0-9]+(\.[0-9]+)?)([mMgG]?)$', 1), '') AS DOUBLE) END AS size
    FROM (SELECT DISTINCT parameter, value FROM pipeline_runs)
)
