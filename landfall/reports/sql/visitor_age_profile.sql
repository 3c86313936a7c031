SELECT visa_classification, immigrant_country, count(*) AS visitors,
    count(*) FILTER (years < 18) AS minors,
    count(*) FILTER (years >= 65) AS seniors,
    avg(years) AS mean_age,
    median(years) AS median_age,
    avg(CASE gender WHEN 'F' THEN 1 WHEN 'M' THEN 0 END) AS female_share,
    count(*) - count(visa_issued_at) AS no_post
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 120 THEN age END AS years FROM fact)
GROUP BY visa_classification, immigrant_country
