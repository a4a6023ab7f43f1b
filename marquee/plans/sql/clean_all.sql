-- Raw and cleaned row counts of each table.
-- needs: clean_people, clean_alternate_titles, clean_titles, clean_crew, clean_episodes, clean_credits, clean_ratings
SELECT 'name_basics' AS table_name, (SELECT count(*) FROM name_basics) AS raw_rows, (SELECT count(*) FROM clean_people) AS clean_rows
UNION ALL
SELECT 'title_akas' AS table_name, (SELECT count(*) FROM title_akas) AS raw_rows, (SELECT count(*) FROM clean_alternate_titles) AS clean_rows
UNION ALL
SELECT 'title_basics' AS table_name, (SELECT count(*) FROM title_basics) AS raw_rows, (SELECT count(*) FROM clean_titles) AS clean_rows
UNION ALL
SELECT 'title_crew' AS table_name, (SELECT count(*) FROM title_crew) AS raw_rows, (SELECT count(*) FROM clean_crew) AS clean_rows
UNION ALL
SELECT 'title_episode' AS table_name, (SELECT count(*) FROM title_episode) AS raw_rows, (SELECT count(*) FROM clean_episodes) AS clean_rows
UNION ALL
SELECT 'title_principals' AS table_name, (SELECT count(*) FROM title_principals) AS raw_rows, (SELECT count(*) FROM clean_credits) AS clean_rows
UNION ALL
SELECT 'title_ratings' AS table_name, (SELECT count(*) FROM title_ratings) AS raw_rows, (SELECT count(*) FROM clean_ratings) AS clean_rows
