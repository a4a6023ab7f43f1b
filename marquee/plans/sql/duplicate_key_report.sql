-- Key repetition and exact copies in each raw table.
SELECT 'name_basics' AS table_name,
       (SELECT count(*) FROM name_basics) AS total_rows,
       (SELECT count(*) FROM (SELECT nconst FROM name_basics GROUP BY nconst)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT nconst FROM name_basics GROUP BY nconst HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM name_basics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM name_basics)) AS exact_copies
UNION ALL
SELECT 'title_akas' AS table_name,
       (SELECT count(*) FROM title_akas) AS total_rows,
       (SELECT count(*) FROM (SELECT titleId, ordering FROM title_akas GROUP BY titleId, ordering)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT titleId, ordering FROM title_akas GROUP BY titleId, ordering HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM title_akas) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_akas)) AS exact_copies
UNION ALL
SELECT 'title_basics' AS table_name,
       (SELECT count(*) FROM title_basics) AS total_rows,
       (SELECT count(*) FROM (SELECT tconst FROM title_basics GROUP BY tconst)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT tconst FROM title_basics GROUP BY tconst HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM title_basics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_basics)) AS exact_copies
UNION ALL
SELECT 'title_crew' AS table_name,
       (SELECT count(*) FROM title_crew) AS total_rows,
       (SELECT count(*) FROM (SELECT tconst FROM title_crew GROUP BY tconst)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT tconst FROM title_crew GROUP BY tconst HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM title_crew) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_crew)) AS exact_copies
UNION ALL
SELECT 'title_episode' AS table_name,
       (SELECT count(*) FROM title_episode) AS total_rows,
       (SELECT count(*) FROM (SELECT tconst FROM title_episode GROUP BY tconst)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT tconst FROM title_episode GROUP BY tconst HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM title_episode) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_episode)) AS exact_copies
UNION ALL
SELECT 'title_principals' AS table_name,
       (SELECT count(*) FROM title_principals) AS total_rows,
       (SELECT count(*) FROM (SELECT tconst, nconst, ordering FROM title_principals GROUP BY tconst, nconst, ordering)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT tconst, nconst, ordering FROM title_principals GROUP BY tconst, nconst, ordering HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM title_principals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_principals)) AS exact_copies
UNION ALL
SELECT 'title_ratings' AS table_name,
       (SELECT count(*) FROM title_ratings) AS total_rows,
       (SELECT count(*) FROM (SELECT tconst FROM title_ratings GROUP BY tconst)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT tconst FROM title_ratings GROUP BY tconst HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM title_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_ratings)) AS exact_copies
