-- The line key and the twelve columns of the fact table.
SELECT
    batch_id, line_no, facility_id, age_group, gender, race, days_of_stay, discharge_year, apr_drg_code,
    apr_mdc_code, apr_severity_of_illness_code, apr_risk_of_mortality, total_charges, total_costs
FROM fact
