-- Raw primary titles trimmed and title-cased.
SELECT tconst, array_to_string(list_transform(string_split(regexp_replace(lower(trim(primaryTitle, ' ')), '(\pL)σ(\PL|$)', '\1ς\2', 'g'), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS primaryTitle FROM title_basics
