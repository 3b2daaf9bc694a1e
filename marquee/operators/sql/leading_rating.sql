SELECT (SELECT rating FROM sel GROUP BY rating ORDER BY count(*) DESC, rating LIMIT 1) AS rating
