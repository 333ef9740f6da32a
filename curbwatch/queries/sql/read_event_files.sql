SELECT file_id, entry_no, unnest({event_fields})
FROM (
    FROM (
        SELECT file_id, unnest(entries) AS entry, generate_subscripts(entries, 1)::INT AS entry_no
        FROM (SELECT file_id, if(json_valid(json_text), json_text, '[]') -> '$[*]' AS entries FROM event_files)
    )
    QUALIFY bool_and(coalesce({is_event_object}, false)) OVER (PARTITION BY file_id)
)
