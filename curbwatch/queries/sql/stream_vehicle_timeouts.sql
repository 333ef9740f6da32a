WITH present AS {feed_clock}
FROM {timeout_notices on on_time_events}
