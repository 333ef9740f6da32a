FROM {streamed_violations} WHERE policy_type = 'Time'
