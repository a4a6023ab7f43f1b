-- Cleaned people: one row per nconst, lists split at commas.
SELECT nconst, trim(primaryName, ' ') AS primaryName,
       CASE WHEN (primaryProfession IS NULL OR primaryProfession = '') THEN ['Unknown'] ELSE string_split(primaryProfession, ',') END AS primaryProfession,
       CASE WHEN (knownForTitles IS NULL OR knownForTitles = '') THEN []::VARCHAR[] ELSE string_split(knownForTitles, ',') END AS knownForTitles
FROM (
    SELECT *, row_number() OVER (PARTITION BY nconst ORDER BY primaryName ASC NULLS FIRST, birthYear ASC NULLS FIRST, deathYear ASC NULLS FIRST, primaryProfession ASC NULLS FIRST, knownForTitles ASC NULLS FIRST) AS rn
    FROM name_basics
    WHERE (nconst IS NOT NULL AND nconst <> '') AND (primaryName IS NOT NULL AND primaryName <> '')
) WHERE rn = 1
