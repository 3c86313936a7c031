SELECT season, count(*) AS visitors FROM arrivals GROUP BY season
