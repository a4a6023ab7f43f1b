-- Raw credits as a tab-separated dump reads them back (the text \N becomes null).
SELECT CASE WHEN tconst = '\N' THEN NULL ELSE tconst END AS tconst, CASE WHEN ordering = '\N' THEN NULL ELSE ordering END AS ordering, CASE WHEN nconst = '\N' THEN NULL ELSE nconst END AS nconst, CASE WHEN category = '\N' THEN NULL ELSE category END AS category, CASE WHEN job = '\N' THEN NULL ELSE job END AS job, CASE WHEN characters = '\N' THEN NULL ELSE characters END AS characters FROM title_principals
