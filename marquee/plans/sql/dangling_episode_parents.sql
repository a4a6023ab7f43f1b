-- Cleaned episodes whose parent is missing or not a series.
-- needs: clean_episodes
SELECT e.tconst, e.parentTconst, CASE WHEN b.k IS NULL THEN 'missing' ELSE 'not_series' END AS problem
FROM clean_episodes e
LEFT JOIN (SELECT tconst AS k, bool_or(coalesce(titleType IN ('tvSeries', 'tvMiniSeries'), false)) AS is_series
           FROM title_basics GROUP BY tconst) b ON b.k = e.parentTconst
WHERE b.k IS NULL OR NOT b.is_series
