-- The size of `rule_units` in kph or milliseconds.
CASE rule_units
    WHEN 'kph' THEN 1 WHEN 'mph' THEN 1.609344::DOUBLE
    WHEN 'seconds' THEN 1000 WHEN 'minutes' THEN 60000 WHEN 'hours' THEN 3600000
END
