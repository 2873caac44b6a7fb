SELECT batch_id, count(*) AS row_count,
    bool_and(total_charges BETWEEN 0 AND 15e6) IS TRUE AS charges_ok,
    bool_and(total_costs BETWEEN 0 AND 15e6) IS TRUE AS costs_ok,
    bool_and(length(apr_drg_code) = 3) IS TRUE AS drg_ok,
    bool_and(length(apr_mdc_code) = 2) IS TRUE AS mdc_ok,
    charges_ok AND costs_ok AND drg_ok AND mdc_ok AS published
FROM fact
GROUP BY batch_id
