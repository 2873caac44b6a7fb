-- The fact table.
SELECT * EXCLUDE (batch_id, line_no) FROM keyed_discharge
