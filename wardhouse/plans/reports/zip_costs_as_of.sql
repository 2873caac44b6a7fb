WITH decisive AS (
    FROM facility_change QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
)
SELECT CASE WHEN c.id IS NULL THEN l.zip_code WHEN NOT c.deleted THEN c.zip_code END AS zip_code,
    count(*) AS discharge_count, sum(costs)::DOUBLE AS total_costs
FROM fact d
ASOF LEFT JOIN decisive c ON d.facility_id = c.id AND d.exported_at >= c.changed_at
LEFT JOIN facility_label l ON d.facility_id = l.facility_id
GROUP BY 1
