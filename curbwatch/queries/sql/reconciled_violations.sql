FROM {detect_violations on trusted_events}
