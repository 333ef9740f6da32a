FROM {detect_violations_literal on on_time_events}
