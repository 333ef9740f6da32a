-- Whether the JSON value `entry` is an object whose known fields are absent, null or rightly typed.
json_type(entry) = 'OBJECT'
AND coalesce(json_type(entry, 'id'), 'NULL') IN ('NULL', 'VARCHAR')
AND coalesce(json_type(entry, 'vehicleId'), 'NULL') IN ('NULL', 'VARCHAR')
AND coalesce(json_type(entry, 'vehicleType'), 'NULL') IN ('NULL', 'VARCHAR')
AND coalesce(json_type(entry, 'zones'), 'NULL') IN ('NULL', 'ARRAY')
AND list_has_all(['NULL', 'VARCHAR'], json_type(entry, '$.zones[*]'))
AND coalesce(json_type(entry, 'speed'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
AND coalesce(json_type(entry, 'timestamp'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
