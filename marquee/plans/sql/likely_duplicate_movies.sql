-- Pairs of movies that share a name, a year and a director.
WITH movies AS (
    SELECT *, TRY_CAST(NULLIF(regexp_extract(startYear, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1), '') AS INTEGER) AS year
    FROM title_basics WHERE titleType = 'movie' AND tconst <> '' AND primaryTitle <> ''
), names AS (
    SELECT tconst, upper(replace(regexp_replace(name, '[\s\pZ]', '', 'g'), 'ß', 'SS')) AS name FROM (
        SELECT tconst, primaryTitle AS name FROM movies UNION SELECT tconst, originalTitle FROM movies
        UNION SELECT titleId, title FROM title_akas WHERE titleId <> '' AND title <> '')
), keys AS (
    SELECT DISTINCT m.tconst, n.name, m.year, c.director
    FROM movies m JOIN names n ON n.tconst = m.tconst
    JOIN (SELECT tconst, unnest(string_split(directors, ',')) AS director FROM title_crew) c ON c.tconst = m.tconst
    WHERE m.year BETWEEN 1900 AND 2025 AND n.name <> '' AND c.director <> ''
)
SELECT DISTINCT a.tconst AS movie_a, b.tconst AS movie_b
FROM keys a JOIN keys b ON a.name = b.name AND a.year = b.year AND a.director = b.director AND a.tconst < b.tconst
