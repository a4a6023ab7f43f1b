-- Raw people names trimmed of ASCII spaces.
SELECT nconst, trim(primaryName, ' ') AS primaryName FROM name_basics
