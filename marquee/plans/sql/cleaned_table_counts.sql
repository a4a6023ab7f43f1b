-- Row counts of the seven cleaned tables.
-- needs: clean_people, clean_alternate_titles, clean_titles, clean_crew, clean_episodes, clean_credits, clean_ratings
SELECT 'name_basics' AS table_name, (SELECT count(*) FROM clean_people) AS rows
UNION ALL
SELECT 'title_akas' AS table_name, (SELECT count(*) FROM clean_alternate_titles) AS rows
UNION ALL
SELECT 'title_basics' AS table_name, (SELECT count(*) FROM clean_titles) AS rows
UNION ALL
SELECT 'title_crew' AS table_name, (SELECT count(*) FROM clean_crew) AS rows
UNION ALL
SELECT 'title_episode' AS table_name, (SELECT count(*) FROM clean_episodes) AS rows
UNION ALL
SELECT 'title_principals' AS table_name, (SELECT count(*) FROM clean_credits) AS rows
UNION ALL
SELECT 'title_ratings' AS table_name, (SELECT count(*) FROM clean_ratings) AS rows
