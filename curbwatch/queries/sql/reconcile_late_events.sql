WITH before_state AS {detect_violations on on_time_events}, after_state AS {reconciled_violations}
FROM {violation_changes}
