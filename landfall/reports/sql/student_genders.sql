SELECT gender, count(*) AS students, count(*) / sum(count(*)) OVER () AS share
FROM arrivals
WHERE visa = 'Student'
GROUP BY gender
