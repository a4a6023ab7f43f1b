-- Raw regions with blanks as 'unknown'.
SELECT titleId, ordering, CASE WHEN (region IS NULL OR region = '') THEN 'unknown' ELSE region END AS region FROM title_akas
