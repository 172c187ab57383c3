"""Staging: parse product-specific payloads into typed columns with normalized labels.

Staging keeps one row per raw record and never shuffles. Missing fields are null, text is neither
trimmed nor case-folded, and a value that can't be cast to its type fails the job. Each ``stg_*``
function returns all its columns, or only the requested ones plus the record's id and tenant, which
avoids parsing the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import ALERTS, CASES, FORTI_EDR, FORTI_SIEM, RUNS, SYSTEMS, Feed
from watchfloor.functions import audit_trail
from watchfloor.functions.caching import built_once
from watchfloor.functions.labels import (
    FALSE_POSITIVE,
    TRUE_POSITIVE,
    UNDETERMINED,
    band,
    decode,
)
from watchfloor.operators.payloads import Payload, has_format

# Case management tool codes.
CASE_SEVERITIES = {1: "medium", 4: "low", 5: "high", 6: "critical"}
CASE_OUTCOMES = {1: FALSE_POSITIVE, 2: TRUE_POSITIVE, 4: TRUE_POSITIVE}
CLOSED_STATE = 9

# FortiSIEM's minimum score for each severity, verdict codes and hostname pattern.
SIEM_SEVERITY_THRESHOLDS = {4: "medium", 7: "high", 10: "critical"}
SIEM_RESOLUTIONS = {2: TRUE_POSITIVE, 3: FALSE_POSITIVE}
SIEM_HOST_PATTERN = "hostName:([^,]+)"

# FortiEDR's classifications.
EDR_RESOLUTIONS = {
    "Malicious": TRUE_POSITIVE,
    "Safe": FALSE_POSITIVE,
    "Likely Safe": FALSE_POSITIVE,
}

# SentinelOne's confidence levels, incident states and verdicts.
SENTINEL_SEVERITIES = {"malicious": "high"}
SENTINEL_TRIAGE_STATES = {"in_progress": "in_progress", "resolved": "closed"}
SENTINEL_RESOLUTIONS = {
    "true_positive": TRUE_POSITIVE,
    "false_positive": FALSE_POSITIVE,
}

# The only automation tool status that counts as success.
RUN_RESULTS = {"FINISHED": "success"}


def case_severity(payload: Payload) -> Column:
    return decode(payload["severity_id"], CASE_SEVERITIES, "medium")


def case_status(payload: Payload) -> Column:
    return decode(payload["state_id"], {CLOSED_STATE: "closed"}, "open")


def case_outcome(payload: Payload) -> Column:
    """Return the outcome, or null for an open case. A case with a null state still gets one."""
    state = payload["state_id"]
    outcome = decode(payload["status_id"], CASE_OUTCOMES, UNDETERMINED)
    return F.when(state.isNull() | (state == CLOSED_STATE), outcome)


def case_history(payload: Payload) -> Column:
    return payload["modification_history"]


def _by_product(siem: Column, edr: Column | None, sentinel: Column) -> Column:
    return (
        F.when(has_format(FORTI_SIEM), siem)
        .when(has_format(FORTI_EDR), edr)
        .otherwise(sentinel)
    )


def alert_detection_name(payload: Payload) -> Column:
    return _by_product(
        siem=payload["incidentTitle"],
        edr=payload["process"],
        sentinel=payload["threatInfo.threatName"],
    )


def alert_severity(payload: Payload) -> Column:
    return _by_product(
        siem=band(payload["eventSeverity"], SIEM_SEVERITY_THRESHOLDS, "low"),
        edr=F.lower(payload["severity"]),
        sentinel=decode(
            payload["threatInfo.confidenceLevel"], SENTINEL_SEVERITIES, "medium"
        ),
    )


def alert_event_time(payload: Payload) -> Column:
    return _by_product(
        siem=payload["incidentFirstSeen"],
        edr=payload["firstSeen"],
        sentinel=payload["createdAt"],
    )


def alert_triage_status(payload: Payload) -> Column:
    return _by_product(
        siem=F.when(payload["incidentStatus"] != 0, "closed").otherwise("new"),
        edr=F.when(payload["handled"], "closed").otherwise("new"),
        sentinel=decode(
            payload["threatInfo.incidentStatus"], SENTINEL_TRIAGE_STATES, "new"
        ),
    )


def alert_resolution(payload: Payload) -> Column:
    return _by_product(
        siem=decode(payload["incidentReso"], SIEM_RESOLUTIONS, UNDETERMINED),
        edr=decode(payload["classification"], EDR_RESOLUTIONS, UNDETERMINED),
        sentinel=decode(
            payload["threatInfo.analystVerdict"], SENTINEL_RESOLUTIONS, UNDETERMINED
        ),
    )


def alert_hostname(payload: Payload) -> Column:
    hostnames = F.regexp_extract_all(
        payload["incidentTarget"], F.lit(SIEM_HOST_PATTERN)
    )
    return _by_product(
        siem=F.get(hostnames, 0),
        edr=payload["deviceName"],
        sentinel=payload["agentRealtimeInfo.agentComputerName"],
    )


def alert_review_time(payload: Payload) -> Column:
    return _by_product(
        siem=payload["incidentClearedTime"],
        edr=None,
        sentinel=payload["threatTimeline.updatedAt"],
    )


def alert_review_analyst(payload: Payload) -> Column:
    return _by_product(
        siem=payload["incidentClearedUser"],
        edr=None,
        sentinel=payload["threatTimeline.username"],
    )


def run_targets(payload: Payload) -> Column:
    """Return the ``alert_id`` and ``case_id`` that a run was started for."""
    return payload["execution_argument"]


_ColumnBuilders = Mapping[str, Callable[[Payload], Column]]

_TABLE_COLUMNS: dict[Feed, _ColumnBuilders] = {
    CASES: {
        "severity": case_severity,
        "status": case_status,
        "case_outcome": case_outcome,
        "occurred_at": lambda payload: payload["custom_attributes.soc.occurred_at"],
        "opened_at": lambda payload: audit_trail.latest(
            case_history(payload), audit_trail.CASE_OPENED
        ),
        "closed_at": lambda payload: audit_trail.latest(
            case_history(payload), audit_trail.CASE_CLOSED
        ),
        "assigned_team": lambda payload: payload["custom_attributes.soc.assigned_team"],
        "assigned_analyst": lambda payload: payload["owner.user_name"],
        "close_principal": lambda payload: audit_trail.close_principal(
            case_history(payload)
        ),
        "source_alert_ref": lambda payload: payload["case_soc_id"],
    },
    ALERTS: {
        "source_product": lambda _: F.col("source_product"),
        "detection_name": alert_detection_name,
        "severity": alert_severity,
        "event_at": alert_event_time,
        "triage_status": alert_triage_status,
        "resolution": alert_resolution,
        "hostname": alert_hostname,
        "reviewed_at": alert_review_time,
        "reviewed_by": alert_review_analyst,
    },
    RUNS: {
        "workflow_name": lambda payload: payload["workflow.name"],
        "started_at": lambda payload: payload["started_at"],
        "ended_at": lambda payload: payload["completed_at"],
        "result_status": lambda payload: decode(
            payload["status"], RUN_RESULTS, "failure"
        ),
        "alert_id": lambda payload: run_targets(payload)["alert_id"],
        "case_id": lambda payload: run_targets(payload)["case_id"],
    },
    SYSTEMS: {
        "source_product": lambda payload: payload["sensor"],
        "hostname": lambda payload: payload["hostname"],
        "monitored_from": lambda payload: payload["enrolled_at"],
        "monitored_to": lambda payload: payload["retired_at"],
    },
}

# Optional columns that are omitted from the staging tables but can be requested by name.
_EXTRA_COLUMNS: dict[Feed, _ColumnBuilders] = {
    CASES: {"history": lambda payload: F.sort_array(case_history(payload))},
    ALERTS: {"agent_id": lambda payload: payload["agentId"]},
}


@built_once
def _build_expressions(
    feed: Feed, names: tuple[str, ...]
) -> tuple[list[Column], list[Column]]:
    """Return the payload fields that the named columns require, and the column expressions."""
    builders = {**_TABLE_COLUMNS[feed], **_EXTRA_COLUMNS.get(feed, {})}
    payload = Payload(feed)
    columns = [
        builders[name](payload).alias(name) for name in names or _TABLE_COLUMNS[feed]
    ]
    return payload.fields(), columns


def stage(
    feed: Feed, raw: DataFrame, *columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage a feed's raw rows. ``keep`` lists input columns to pass through unchanged."""
    fields, expressions = _build_expressions(feed, tuple(dict.fromkeys(columns)))
    return raw.select("*", *fields).select(
        feed.id_column, "tenant_id", *expressions, *keep
    )


def stg_cases(raw_cases: DataFrame, *columns: str) -> DataFrame:
    """Stage cases, taking the latest opened and closed timestamps from the audit trail.

    ``history``, the full audit trail in chronological order, is returned only when requested.
    """
    return stage(CASES, raw_cases, *columns)


def stg_alerts(raw_alerts: DataFrame, *columns: str) -> DataFrame:
    """Stage all products' alerts in one schema. ``agent_id`` is returned only when requested."""
    return stage(ALERTS, raw_alerts, *columns)


def stg_runs(raw_runs: DataFrame, *columns: str) -> DataFrame:
    """Stage automation runs. An unfinished run counts as a failure."""
    return stage(RUNS, raw_runs, *columns)


def stg_systems(raw_systems: DataFrame, *columns: str) -> DataFrame:
    """Stage monitoring intervals. The product is the installed sensor, not the polled connector."""
    return stage(SYSTEMS, raw_systems, *columns)


def stg_case_alert_links(cases: DataFrame) -> DataFrame:
    """Return each case id with the alert id it references, whether or not that alert exists."""
    alert_ref = F.col("source_alert_ref")
    return cases.filter(alert_ref.isNotNull()).select(
        "source_case_id", alert_ref.alias("source_alert_id")
    )
