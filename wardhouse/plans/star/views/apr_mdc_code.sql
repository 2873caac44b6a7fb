-- The MDC dimension.
SELECT DISTINCT apr_mdc_code AS code, apr_mdc_description AS description FROM fact
