-- Distinct session rows (null equals null, NaN equals NaN).
SELECT DISTINCT * FROM charge_sessions
