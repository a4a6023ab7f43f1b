-- Raw titles of type exactly 'movie'.
SELECT * FROM title_basics WHERE titleType = 'movie'
