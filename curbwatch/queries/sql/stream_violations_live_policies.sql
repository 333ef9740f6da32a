FROM {detect_violations_as_of on on_time_events}
