WITH before_state AS {detect_violations}, after_state AS {backfilled_violations}
FROM {violation_changes}
