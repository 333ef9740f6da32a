-- The typed fields of the JSON object `entry`.
struct_pack(
    event_id := lower(entry ->> 'id'), vehicle_id := lower(entry ->> 'vehicleId'),
    vehicle_type := entry ->> 'vehicleType',
    zone_ids := coalesce(
        array_to_string(list_sort(list_distinct(list_transform(entry ->> '$.zones[*]', lambda id: lower(id)))), ','), ''
    ),
    speed := try_cast(entry ->> 'speed' AS DOUBLE), ts_ms := try_cast(entry ->> 'timestamp' AS BIGINT)
)
