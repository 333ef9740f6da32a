WITH updates AS {standard_updates}
SELECT policy_id, arrival_no, start_ms AS session_start_ms, pane_no, is_closer FROM {updates_in_panes}
