-- Raw jobs: blank null, others trimmed.
SELECT tconst, nconst, ordering, CASE WHEN (job IS NULL OR job = '') THEN NULL ELSE trim(job, ' ') END AS job FROM title_principals
