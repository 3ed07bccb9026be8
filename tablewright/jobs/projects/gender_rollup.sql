SELECT gender, count(*) AS ct FROM raw_users GROUP BY gender
