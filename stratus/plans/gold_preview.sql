-- First five monthly summary rows of the DataFrame path's daily table.
-- DuckDB dialect; every table is a view of the same name.
SELECT * FROM (SELECT
    strftime(date, '%Y-%m') AS year_month,
    location,
    CASE WHEN bool_or(isnan(temperature_2m_max)) THEN CAST('NaN' AS DOUBLE) WHEN count(temperature_2m_max) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END * 1000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(CASE WHEN NOT isnan(temperature_2m_max) THEN temperature_2m_max END * 1000) AS HUGEINT))) + 10 * count(temperature_2m_max)) // (20 * count(temperature_2m_max))) AS DOUBLE) / 100 END AS avg_temp_max_c,
    CASE WHEN bool_or(isnan(temperature_2m_min)) THEN CAST('NaN' AS DOUBLE) WHEN count(temperature_2m_min) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END * 1000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(CASE WHEN NOT isnan(temperature_2m_min) THEN temperature_2m_min END * 1000) AS HUGEINT))) + 10 * count(temperature_2m_min)) // (20 * count(temperature_2m_min))) AS DOUBLE) / 100 END AS avg_temp_min_c,
    CASE WHEN isnan(max(temperature_2m_max)) THEN max(temperature_2m_max) ELSE CAST(sign(CAST(round(CASE WHEN NOT isnan(max(temperature_2m_max)) THEN max(temperature_2m_max) END * 1000) AS HUGEINT)) * ((2 * abs(CAST(round(CASE WHEN NOT isnan(max(temperature_2m_max)) THEN max(temperature_2m_max) END * 1000) AS HUGEINT)) + 10) // 20) AS DOUBLE) / 100 END AS max_temp_max_c,
    CASE WHEN isnan(min(temperature_2m_min)) THEN min(temperature_2m_min) ELSE CAST(sign(CAST(round(CASE WHEN NOT isnan(min(temperature_2m_min)) THEN min(temperature_2m_min) END * 1000) AS HUGEINT)) * ((2 * abs(CAST(round(CASE WHEN NOT isnan(min(temperature_2m_min)) THEN min(temperature_2m_min) END * 1000) AS HUGEINT)) + 10) // 20) AS DOUBLE) / 100 END AS min_temp_min_c,
    CASE WHEN bool_or(isnan(precipitation_sum)) THEN CAST('NaN' AS DOUBLE) WHEN count(precipitation_sum) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END * 1000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END * 1000) AS HUGEINT))) + 10) // 20) AS DOUBLE) / 100 END AS total_precipitation_mm,
    CASE WHEN bool_or(isnan(precipitation_sum)) THEN CAST('NaN' AS DOUBLE) WHEN count(precipitation_sum) = 0 THEN NULL ELSE CAST(sign(sum(CAST(round(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END * 1000) AS HUGEINT))) * ((2 * abs(sum(CAST(round(CASE WHEN NOT isnan(precipitation_sum) THEN precipitation_sum END * 1000) AS HUGEINT))) + 10 * count(precipitation_sum)) // (20 * count(precipitation_sum))) AS DOUBLE) / 100 END AS avg_precipitation_mm,
    CAST(count(*) FILTER (WHERE precipitation_sum > 0) AS BIGINT) AS days_with_precipitation,
    CAST(count(*) AS BIGINT) AS days_observed
FROM daily_weather
GROUP BY 1, 2) ORDER BY year_month ASC NULLS FIRST, location ASC NULLS FIRST LIMIT 5
