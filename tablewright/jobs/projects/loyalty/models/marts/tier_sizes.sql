-- How many customers each tier has, and how many of them are halfway to gold.
SELECT tier, count(*) AS customers, count_if(points * 2 >= :gold_points) AS halfway_to_gold
FROM {members}
GROUP BY tier
