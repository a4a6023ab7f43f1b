-- Rows of each raw table.
SELECT 'name_basics' AS table_name, count(*) AS rows FROM name_basics
UNION ALL
SELECT 'title_akas' AS table_name, count(*) AS rows FROM title_akas
UNION ALL
SELECT 'title_basics' AS table_name, count(*) AS rows FROM title_basics
UNION ALL
SELECT 'title_crew' AS table_name, count(*) AS rows FROM title_crew
UNION ALL
SELECT 'title_episode' AS table_name, count(*) AS rows FROM title_episode
UNION ALL
SELECT 'title_principals' AS table_name, count(*) AS rows FROM title_principals
UNION ALL
SELECT 'title_ratings' AS table_name, count(*) AS rows FROM title_ratings
