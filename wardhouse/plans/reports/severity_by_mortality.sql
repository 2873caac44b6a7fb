SELECT apr_mdc_code, apr_severity_of_illness_code,
    count(*) FILTER (regexp_full_match(apr_risk_of_mortality, ' *minor *', 'i')) AS minor_count,
    count(*) FILTER (regexp_full_match(apr_risk_of_mortality, ' *moderate *', 'i')) AS moderate_count,
    count(*) FILTER (regexp_full_match(apr_risk_of_mortality, ' *major *', 'i')) AS major_count,
    count(*) FILTER (regexp_full_match(apr_risk_of_mortality, ' *extreme *', 'i')) AS extreme_count,
    count(*) - minor_count - moderate_count - major_count - extreme_count AS other_count
FROM fact
GROUP BY apr_mdc_code, apr_severity_of_illness_code
