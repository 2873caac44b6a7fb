WITH RECURSIVE link AS (
    SELECT facility_id, min(main_site_id) FILTER (
        main_site_id NOT IN ('', facility_id) AND main_site_id IN (SELECT facility_id FROM raw_facilities)
    ) AS parent
    FROM raw_facilities WHERE facility_id <> '' GROUP BY facility_id
), descent AS (
    SELECT facility_id, facility_id AS top_site_id, 0 AS hops FROM link WHERE parent IS NULL
    UNION ALL
    SELECT link.facility_id, top_site_id, hops + 1 FROM descent JOIN link ON parent = descent.facility_id
), network AS (
    SELECT top_site_id, sum(costs)::DOUBLE AS network_costs FROM descent JOIN fact USING (facility_id) GROUP BY ALL
)
SELECT facility_id, top_site_id, hops, network_costs
FROM link LEFT JOIN descent USING (facility_id) LEFT JOIN network USING (top_site_id)
