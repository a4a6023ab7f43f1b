-- How many master movies lack each joined attribute.
-- needs: movie_master
SELECT count(*) AS movies,
       count(*) FILTER (WHERE rating IS NULL) AS no_rating,
       count(*) FILTER (WHERE directors = '') AS no_directors,
       count(*) FILTER (WHERE lead_actor IS NULL) AS no_lead_actor,
       count(*) FILTER (WHERE lead_actress IS NULL) AS no_lead_actress,
       count(*) FILTER (WHERE alternate_title IS NULL) AS no_alternate_title
FROM movie_master
