WITH aged AS (SELECT *, DATE '2017-01-31' - registered_on AS tenure FROM {dated_members}),
learnt AS (
    SELECT list(DISTINCT registered_via ORDER BY registered_via)
               FILTER (registered_via IS NOT NULL) AS channels,
           list(DISTINCT city ORDER BY city) FILTER (city IS NOT NULL) AS cities,
           avg(bd) AS bd_mean, coalesce(nullif(stddev_pop(bd), 0), 1) AS bd_unit,
           avg(tenure) AS tenure_mean, coalesce(nullif(stddev_pop(tenure), 0), 1) AS tenure_unit
    FROM aged)
SELECT msno, (bd - bd_mean) / bd_unit AS bd_scaled,
       CASE WHEN gender = 'male' THEN 1 ELSE 0 END AS gender_male,
       CASE WHEN gender IN ('male', 'female') THEN 0 ELSE 1 END AS gender_unknown,
       (tenure - tenure_mean) / tenure_unit AS reg_days_scaled,
       [(code IS NOT DISTINCT FROM registered_via)::INTEGER FOR code IN coalesce(channels[2:], [])]
           AS registered_via_flags,
       [(code IS NOT DISTINCT FROM city)::INTEGER FOR code IN coalesce(cities[2:], [])]
           AS city_flags
FROM aged, learnt
