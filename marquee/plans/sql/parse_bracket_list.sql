-- Raw character lists parsed.
SELECT tconst, nconst, ordering, CASE WHEN (characters IS NULL OR characters = '') THEN NULL ELSE string_split(translate(characters, '[]"', ''), ',') END AS characters FROM title_principals
