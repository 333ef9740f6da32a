SELECT policy_id, arrival_no, e.event_id, e.vehicle_id, e.ts_ms, false AS matched, notice_ts_ms
FROM {timed_out_events} e JOIN {match_policies} USING (arrival_no)
