-- Missing values per column of the cleaned tables.
-- needs: clean_people, clean_alternate_titles, clean_titles, clean_crew, clean_episodes, clean_credits, clean_ratings
SELECT 'name_basics' AS table_name, 'nconst' AS column_name,
       count(*) FILTER (WHERE nconst IS NULL OR nconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE nconst IS NULL OR nconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_people
UNION ALL
SELECT 'name_basics' AS table_name, 'primaryName' AS column_name,
       count(*) FILTER (WHERE primaryName IS NULL OR primaryName = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE primaryName IS NULL OR primaryName = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_people
UNION ALL
SELECT 'name_basics' AS table_name, 'primaryProfession' AS column_name,
       count(*) FILTER (WHERE primaryProfession IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE primaryProfession IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_people
UNION ALL
SELECT 'name_basics' AS table_name, 'knownForTitles' AS column_name,
       count(*) FILTER (WHERE knownForTitles IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE knownForTitles IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_people
UNION ALL
SELECT 'title_akas' AS table_name, 'titleId' AS column_name,
       count(*) FILTER (WHERE titleId IS NULL OR titleId = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE titleId IS NULL OR titleId = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_akas' AS table_name, 'ordering' AS column_name,
       count(*) FILTER (WHERE ordering IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE ordering IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_akas' AS table_name, 'title' AS column_name,
       count(*) FILTER (WHERE title IS NULL OR title = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE title IS NULL OR title = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_akas' AS table_name, 'region' AS column_name,
       count(*) FILTER (WHERE region IS NULL OR region = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE region IS NULL OR region = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_akas' AS table_name, 'language' AS column_name,
       count(*) FILTER (WHERE language IS NULL OR language = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE language IS NULL OR language = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_akas' AS table_name, 'types' AS column_name,
       count(*) FILTER (WHERE types IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE types IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_akas' AS table_name, 'isOriginalTitle' AS column_name,
       count(*) FILTER (WHERE isOriginalTitle IS NULL OR isOriginalTitle = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE isOriginalTitle IS NULL OR isOriginalTitle = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_alternate_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'tconst' AS column_name,
       count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'titleType' AS column_name,
       count(*) FILTER (WHERE titleType IS NULL OR titleType = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE titleType IS NULL OR titleType = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'primaryTitle' AS column_name,
       count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE primaryTitle IS NULL OR primaryTitle = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'originalTitle' AS column_name,
       count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE originalTitle IS NULL OR originalTitle = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'isAdult' AS column_name,
       count(*) FILTER (WHERE isAdult IS NULL OR isAdult = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE isAdult IS NULL OR isAdult = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'startYear' AS column_name,
       count(*) FILTER (WHERE startYear IS NULL OR startYear = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE startYear IS NULL OR startYear = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'runtimeMinutes' AS column_name,
       count(*) FILTER (WHERE runtimeMinutes IS NULL OR runtimeMinutes = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE runtimeMinutes IS NULL OR runtimeMinutes = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_basics' AS table_name, 'genres' AS column_name,
       count(*) FILTER (WHERE genres IS NULL OR genres = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE genres IS NULL OR genres = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_titles
UNION ALL
SELECT 'title_crew' AS table_name, 'tconst' AS column_name,
       count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_crew
UNION ALL
SELECT 'title_crew' AS table_name, 'directors' AS column_name,
       count(*) FILTER (WHERE directors IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE directors IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_crew
UNION ALL
SELECT 'title_crew' AS table_name, 'writers' AS column_name,
       count(*) FILTER (WHERE writers IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE writers IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_crew
UNION ALL
SELECT 'title_episode' AS table_name, 'tconst' AS column_name,
       count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_episodes
UNION ALL
SELECT 'title_episode' AS table_name, 'parentTconst' AS column_name,
       count(*) FILTER (WHERE parentTconst IS NULL OR parentTconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE parentTconst IS NULL OR parentTconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_episodes
UNION ALL
SELECT 'title_episode' AS table_name, 'seasonNumber' AS column_name,
       count(*) FILTER (WHERE seasonNumber IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE seasonNumber IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_episodes
UNION ALL
SELECT 'title_episode' AS table_name, 'episodeNumber' AS column_name,
       count(*) FILTER (WHERE episodeNumber IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE episodeNumber IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_episodes
UNION ALL
SELECT 'title_principals' AS table_name, 'tconst' AS column_name,
       count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_credits
UNION ALL
SELECT 'title_principals' AS table_name, 'ordering' AS column_name,
       count(*) FILTER (WHERE ordering IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE ordering IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_credits
UNION ALL
SELECT 'title_principals' AS table_name, 'nconst' AS column_name,
       count(*) FILTER (WHERE nconst IS NULL OR nconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE nconst IS NULL OR nconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_credits
UNION ALL
SELECT 'title_principals' AS table_name, 'category' AS column_name,
       count(*) FILTER (WHERE category IS NULL OR category = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE category IS NULL OR category = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_credits
UNION ALL
SELECT 'title_principals' AS table_name, 'job' AS column_name,
       count(*) FILTER (WHERE job IS NULL OR job = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE job IS NULL OR job = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_credits
UNION ALL
SELECT 'title_principals' AS table_name, 'characters' AS column_name,
       count(*) FILTER (WHERE characters IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE characters IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_credits
UNION ALL
SELECT 'title_ratings' AS table_name, 'tconst' AS column_name,
       count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE tconst IS NULL OR tconst = '\N') / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_ratings
UNION ALL
SELECT 'title_ratings' AS table_name, 'movieRating' AS column_name,
       count(*) FILTER (WHERE movieRating IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE movieRating IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_ratings
UNION ALL
SELECT 'title_ratings' AS table_name, 'numVotes' AS column_name,
       count(*) FILTER (WHERE numVotes IS NULL) AS null_count, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN round(100.0 * count(*) FILTER (WHERE numVotes IS NULL) / count(*), 2) ELSE 0.0 END AS null_pct
FROM clean_ratings
