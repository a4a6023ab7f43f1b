-- Raw titles as a tab-separated dump reads them back (the text \N becomes null).
SELECT CASE WHEN tconst = '\N' THEN NULL ELSE tconst END AS tconst, CASE WHEN titleType = '\N' THEN NULL ELSE titleType END AS titleType, CASE WHEN primaryTitle = '\N' THEN NULL ELSE primaryTitle END AS primaryTitle, CASE WHEN originalTitle = '\N' THEN NULL ELSE originalTitle END AS originalTitle, CASE WHEN isAdult = '\N' THEN NULL ELSE isAdult END AS isAdult, CASE WHEN startYear = '\N' THEN NULL ELSE startYear END AS startYear, CASE WHEN endYear = '\N' THEN NULL ELSE endYear END AS endYear, CASE WHEN runtimeMinutes = '\N' THEN NULL ELSE runtimeMinutes END AS runtimeMinutes, CASE WHEN genres = '\N' THEN NULL ELSE genres END AS genres FROM title_basics
