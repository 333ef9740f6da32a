WITH
    parsed AS (
        SELECT *, {event_fields} AS event,
               CASE WHEN NOT coalesce({is_event_object}, false) THEN 'malformed'
                    WHEN (event).event_id IS NULL OR (event).vehicle_id IS NULL OR (event).ts_ms IS NULL
                        THEN 'incomplete'
               END AS fault
        FROM (SELECT DISTINCT *, if(json_valid(json_text), json_text, NULL) AS entry FROM event_messages)
    ),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY fault, event.event_id ORDER BY received_at_ms, message_id) AS place
        FROM parsed
    )
SELECT message_id, coalesce(fault, if(place = 1, 'stored', 'resend')) AS status,
       unnest(if(fault IS NULL AND place = 1, event, NULL))
FROM placed
