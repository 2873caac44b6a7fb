WITH level_0 AS (
    SELECT *, if(count(*) OVER (PARTITION BY race, gender, age_group, facility_id, discharge_year) >= 11, 0, 1) AS level
    FROM (SELECT DISTINCT * FROM keyed_discharge)
), level_1 AS (
    SELECT * REPLACE (
        if(count(*) OVER (PARTITION BY level, gender, age_group, facility_id, discharge_year) >= 11, level, 2) AS level
    ) FROM level_0
), level_2 AS (
    SELECT * REPLACE (
        if(count(*) OVER (PARTITION BY level, age_group, facility_id, discharge_year) >= 11, level, 3) AS level
    ) FROM level_1
), level_3 AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY level, facility_id, discharge_year) >= 11, level, 4) AS level)
    FROM level_2
)
SELECT level AS mask_level, * EXCLUDE (batch_id, line_no, level) REPLACE (
    if(level < 1, race, NULL) AS race, if(level < 2, gender, NULL) AS gender,
    if(level < 3, age_group, NULL) AS age_group, if(level < 4, facility_id, NULL) AS facility_id
)
FROM level_3
QUALIFY count(*) OVER (PARTITION BY level, discharge_year) >= 11
