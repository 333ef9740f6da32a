"""Slow, row-by-row reference implementations, without Spark, of the jobs that cannot be expressed in SQL."""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

GAP_MS, TIMEOUT_MS = 600_000, 172_800_000
TIME_UNITS = {"seconds": 1_000, "minutes": 60_000, "hours": 3_600_000}

EVENT_JSON_SCHEMA = {
    "id": str,
    "vehicleId": str,
    "vehicleType": str,
    "zones": [str],
    "speed": float,
    "timestamp": int,
}
RULE_JSON_SCHEMA = {
    **dict.fromkeys(("id", "name", "policyType", "units"), str),
    "minimum": float,
    "maximum": float,
    "zones": [str],
}
POLICY_JSON_SCHEMA = {
    **dict.fromkeys(("id", "name", "description", "policyType"), str),
    "rules": [RULE_JSON_SCHEMA],
    "startsAt": int,
    "endsAt": int,
    "matches": {"vehicleTypes": [str]},
    "supersedes": [str],
}


def _conform_to_schema(value: object, schema: object) -> object:
    if value is None:
        return None
    if isinstance(schema, dict) and isinstance(value, dict):
        return {
            name: _conform_to_schema(value.get(name), field_schema)
            for name, field_schema in schema.items()
        }
    if isinstance(schema, list) and isinstance(value, list):
        return [_conform_to_schema(element, schema[0]) for element in value]
    if type(value) is schema or (schema is float and type(value) is int):
        return schema(value)
    raise ValueError(value)


def iter_file_entries(
    files: Iterable[dict], schema: dict
) -> Iterator[tuple[tuple[int, int], dict]]:
    """Yield ``((file_id, position), entry)`` for each JSON object in upload order, skipping malformed files."""
    for file in sorted(files, key=lambda file: file["file_id"]):
        try:
            entries = _conform_to_schema(json.loads(file["json_text"]), [schema])
        except ValueError:
            continue
        if entries is not None and None not in entries:
            yield from (
                ((file["file_id"], position), entry)
                for position, entry in enumerate(entries, 1)
            )


def lower(text: str | None) -> str | None:
    return text and text.lower()


def normalize_ids(ids: list | None) -> list[str]:
    return sorted({lower(raw_id) for raw_id in ids or () if raw_id is not None})


def is_valid(policy: dict) -> bool:
    def is_valid_rule(rule: dict | None) -> bool:
        if rule is None or rule["policy_type"] != policy["policy_type"]:
            return False
        if rule["policy_type"] == "Time":
            return rule["units"] in TIME_UNITS and rule["maximum"] is not None
        return rule["policy_type"] == "Speed" and rule["units"] in ("kph", "mph")

    return (
        policy["policy_id"] is not None
        and bool(policy["rules"])
        and all(map(is_valid_rule, policy["rules"]))
    )


def _covers(policy: dict, event: dict) -> bool:
    zones = set(event["zones"] or ()) - {None}
    return any(zones.intersection(rule["zones"] or ()) for rule in policy["rules"])


def _violates_speed_rule(policy: dict, event: dict) -> bool:
    speed, min_speed, max_speed = (
        math.nan if value is None else value
        for value in (
            event["speed"],
            policy["rules"][0]["minimum"],
            policy["rules"][0]["maximum"],
        )
    )
    return speed >= max_speed or speed <= min_speed


@dataclass
class _Session:
    start_ms: int
    reach_ms: int
    anchor_ms: int
    pane: list[tuple[dict, dict, bool]] = field(default_factory=list)


class ReferenceDetector:
    """Processes policies and events one at a time and collects every emitted window in ``windows``.

    With events in event-time order, it reproduces the batch job. With events in arrival order and an advancing
    ``clock_ms``, it reproduces the no-wait streaming job.
    """

    def __init__(self) -> None:
        self.windows: list[dict] = []
        self.clock_ms = -math.inf
        self._policies: dict[str, dict] = {}
        self._vehicles: dict[str, tuple[dict, set[str]]] = {}
        self._sessions: dict[tuple, _Session] = {}

    def take_policy(self, policy: dict) -> None:
        if is_valid(policy):
            self._policies[policy["policy_id"]] = policy
            for last_event, active_policy_ids in self._vehicles.values():
                if _covers(policy, last_event):
                    active_policy_ids.add(policy["policy_id"])

    def take_event(self, event: dict) -> None:
        last_event, active_policy_ids = self._vehicles.get(
            event["vehicle_id"], (event, set())
        )
        if max(self.clock_ms, event["ts_ms"]) - last_event["ts_ms"] > TIMEOUT_MS:
            active_policy_ids = set()
        matched_policy_ids = {
            policy_id
            for policy_id, policy in self._policies.items()
            if _covers(policy, event)
        }
        for policy_id in matched_policy_ids | active_policy_ids:
            self._update(
                self._policies[policy_id], event, policy_id in matched_policy_ids
            )
        self._vehicles[event["vehicle_id"]] = event, matched_policy_ids

    def finish(self) -> list[dict]:
        for session in self._sessions.values():
            self._fire(session)
        return self.windows

    def _update(self, policy: dict, event: dict, matched: bool) -> None:
        session_key = (policy["policy_id"], policy["policy_type"], event["vehicle_id"])
        ts_ms = event["ts_ms"]
        is_on_time = ts_ms + GAP_MS > self.clock_ms
        session = self._sessions.get(session_key)
        is_open = session is not None and session.reach_ms + GAP_MS > self.clock_ms
        if not (
            is_open and session.anchor_ms - GAP_MS <= ts_ms <= session.reach_ms + GAP_MS
        ):
            if not is_on_time:
                return
            if session is not None:
                self._fire(session)
            session = self._sessions[session_key] = _Session(ts_ms, ts_ms, ts_ms)
        session.start_ms, session.reach_ms = min(session.start_ms, ts_ms), max(
            session.reach_ms, ts_ms
        )
        if is_on_time:
            session.anchor_ms = min(session.anchor_ms, ts_ms)
        stays_open = matched and (
            policy["policy_type"] == "Time" or _violates_speed_rule(policy, event)
        )
        session.pane.append((policy, event, stays_open))
        if not stays_open:
            self._fire(session)

    def _fire(self, session: _Session) -> None:
        pane, session.pane = session.pane, []
        if not pane:
            return
        policy, first_event, confirmed = pane[0]
        if policy["policy_type"] == "Time":
            if not confirmed:
                return
            timestamps = [event["ts_ms"] for _, event, _ in pane]
            rule = policy["rules"][0]
            confirmed = (
                max(timestamps) - min(timestamps)
                >= rule["maximum"] * TIME_UNITS[rule["units"]]
            )
        self.windows.append(
            {
                "policy_id": policy["policy_id"],
                "first_arrival_no": first_event["arrival_no"],
                "policy_type": policy["policy_type"],
                "vehicle_id": first_event["vehicle_id"],
                "start_ms": session.start_ms,
                "end_ms": session.reach_ms + GAP_MS,
                "version_no": policy.get("version_no"),
                "confirmed": confirmed,
            }
        )


def _filter_usable_events(events: Iterable[dict]) -> list[dict]:
    return [
        event
        for event in events
        if event["vehicle_id"] is not None and event["ts_ms"] is not None
    ]


def windows_in_time_order(
    events: Iterable[dict], policies: Iterable[dict]
) -> list[dict]:
    detector = ReferenceDetector()
    for policy in policies:
        detector.take_policy(policy)
    for event in sorted(
        _filter_usable_events(events),
        key=lambda event: (event["ts_ms"], event["arrival_no"]),
    ):
        detector.take_event(event)
    return detector.finish()


def windows_in_arrival_order(
    events: Iterable[dict], versions: Iterable[dict]
) -> list[dict]:
    detector = ReferenceDetector()
    pending = sorted(
        versions,
        key=lambda version: (version["received_at_ms"], version["version_no"]),
        reverse=True,
    )
    for event in sorted(
        _filter_usable_events(events), key=lambda event: event["arrival_no"]
    ):
        while pending and pending[-1]["received_at_ms"] <= event["received_at_ms"]:
            detector.take_policy(pending.pop())
        if event["ts_ms"] - event["received_at_ms"] <= GAP_MS:
            detector.take_event(event)
            detector.clock_ms = max(detector.clock_ms, event["ts_ms"])
    return detector.finish()
