SELECT favorite_color, created_at::DATE AS metric_day, count(id) AS number_of_people,
       sum(tenure)::BIGINT AS years_tenure
FROM people GROUP BY favorite_color, metric_day
