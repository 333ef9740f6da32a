FROM {match_updates on on_time_events}
