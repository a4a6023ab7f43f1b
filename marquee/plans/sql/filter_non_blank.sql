-- Raw titles with a non-blank id and primary title.
SELECT * FROM title_basics WHERE (tconst IS NOT NULL AND tconst <> '') AND (primaryTitle IS NOT NULL AND primaryTitle <> '')
