-- Raw people without birth and death years.
SELECT nconst, primaryName, primaryProfession, knownForTitles FROM name_basics
