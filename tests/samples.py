"""Two synthetic test datasets: a small hand-verifiable example and randomized edge cases."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from typing import Any

from tests.records import (
    LOADED_AT,
    DataSet,
    Record,
    alert,
    at,
    case,
    delivery,
    to_iso,
    to_epoch_millis,
    run,
    to_epoch_seconds,
    system,
    make_audit_trail,
)

OPENED, CLOSED = "case opened", "case closed"


def make_auto_close_run(
    record_id: str, status: str, start: str, duration_seconds: int, case_id: str
) -> Record:
    return run(
        record_id,
        workflow={"name": "auto-close-incident"},
        status=status,
        started_at=to_epoch_seconds(start),
        completed_at=to_epoch_seconds(start) + duration_seconds,
        execution_argument=json.dumps({"case_id": case_id}),
    )


def make_example_dataset() -> DataSet:
    """Return twelve records across two tenants, few enough to assert on whole output tables."""
    systems = [
        system(
            "sys1", hostname="h1", sensor="FortiSIEM", enrolled_at=to_iso("2024-01-10")
        ),
        system(
            "sys2",
            hostname="h2",
            sensor="FortiEDR",
            enrolled_at=to_iso("2023-12-20"),
            retired_at=to_iso("2024-01-31 23:59:59"),
        ),
        system(
            "sys3",
            "b",
            hostname="h3",
            sensor="SentinelOne",
            enrolled_at=to_iso("2024-01-31 23:59:59.5"),
        ),
    ]
    alerts = [
        alert(
            "al1",
            "FortiSIEM",
            incidentTitle="Port sweep",
            eventSeverity=10,
            incidentStatus=2,
            incidentReso=2,
            incidentFirstSeen=to_epoch_millis("2024-01-15 10:00"),
            incidentTarget="hostIpAddr:192.0.2.1, hostName:h1",
            incidentClearedTime=to_epoch_millis("2024-01-15 13:59"),
            incidentClearedUser="ana",
        ),
        alert(
            "al2",
            "FortiEDR",
            process="backup.exe",
            severity="High",
            firstSeen="2024-01-31 23:30:00",
            handled=True,
            classification="Likely Safe",
            deviceName="h2",
        ),
        alert(
            "al3",
            "SentinelOne",
            "b",
            createdAt=to_iso("2024-03-05 08:00:00.25"),
            threatInfo={
                "threatName": "Test.File",
                "confidenceLevel": "malicious",
                "analystVerdict": "undefined",
                "incidentStatus": "in_progress",
            },
            agentRealtimeInfo={"agentComputerName": "h3"},
            threatTimeline={"username": "ben", "updatedAt": to_iso("2024-03-05 14:00")},
        ),
        alert(
            "al4",
            "FortiSIEM",
            incidentTitle="Odd login",
            eventSeverity=3,
            incidentStatus=0,
            incidentReso=3,
            incidentFirstSeen=to_epoch_millis("2024-01-20"),
            incidentTarget="hostIpAddr:192.0.2.9",
        ),
    ]
    cases = [
        case(
            "case1",
            severity_id=6,
            state_id=9,
            status_id=4,
            case_soc_id="al1",
            owner={"user_name": "ana"},
            custom_attributes={
                "soc": {
                    "occurred_at": to_iso("2024-01-15 09:40"),
                    "assigned_team": "blue",
                }
            },
            modification_history=make_audit_trail(
                ("2024-01-15 10:30", "ana", OPENED),
                ("2024-01-15 12:00", "shuffle-bot", CLOSED),
            ),
        ),
        case(
            "case2",
            severity_id=3,
            state_id=2,
            status_id=0,
            case_soc_id="al2",
            owner={"user_name": "ben"},
            custom_attributes={
                "soc": {
                    "occurred_at": to_iso("2024-01-31 23:45"),
                    "assigned_team": "blue",
                }
            },
            modification_history=make_audit_trail(("2024-02-01 00:10", "ben", OPENED)),
        ),
    ]
    runs = [
        make_auto_close_run("run1", "FAILED", "2024-01-15 11:40", 10, "case1"),
        make_auto_close_run("run2", "FINISHED", "2024-01-15 11:59", 60, "case1"),
        make_auto_close_run("run3", "FINISHED", "2024-01-15 11:50", 30, "case1"),
    ]
    return DataSet([*systems, *alerts, *cases, *runs])


class _EdgeCaseGenerator:
    """Generate random records from small value pools so IDs, hosts and timestamps often collide."""

    TENANTS = ("tn-001", "tn-001", "tn-002", "TN-002", "")
    HOSTS = ("gw", "gw", "gw", "GW", "web ", "web", "db-ø", "lone", "", None)
    USERS = (
        "Ambrix",
        "ambrix",
        "caldrow",
        "Zed",
        "Élan",
        "shuffle-bot",
        "shuffle-bot",
        "",
        None,
    )
    DETECTIONS = ("scan", "scan", "Scan", 'say "hi"\n', "a:b", "", None)
    PRODUCTS = ("FortiSIEM", "FortiEDR", "SentinelOne", "fortiedr", "OtherXDR")
    ANCHORS = ("2024-02-29 23:59:59", "2024-03-10 06:00", "2024-05-01", "2024-12-02")
    SIZES = {"alert": 240, "case": 60, "run": 90, "system": 40}
    PREFIXES = {"alert": "AL", "case": "CS", "run": "RN", "system": "SY"}

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def sometimes_null(self, value: Any) -> Any:
        return None if self.random.random() < 0.1 else value

    def loose(self, value: Any) -> Any:
        """Return a number or boolean, occasionally encoded as a string."""
        return (
            json.dumps(value)
            if value is not None and self.random.random() < 0.2
            else value
        )

    def time(self) -> datetime | None:
        """Return a nullable timestamp on or near a month, day, shift or time window boundary."""
        offset = timedelta(
            minutes=15 * self.random.randint(-4, 4), days=self.pick(0, 0, 0, 0, 1, -3)
        )
        jitter = timedelta(
            microseconds=self.pick(0, 0, 0, 1, -1, 1_000_000, -1_000_000)
        )
        return self.sometimes_null(at(self.pick(*self.ANCHORS)) + offset + jitter)

    def iso_time(self) -> str | None:
        timestamp = self.time()
        tz = timezone(timedelta(minutes=self.pick(0, 330, -480)))
        return timestamp and self.pick(
            to_iso(timestamp), timestamp.replace(tzinfo=UTC).astimezone(tz).isoformat()
        )

    def id_of(self, record_type: str) -> str:
        """Return an ID that is a hot key, a regular key or absent from the stored records."""
        number = self.pick(
            1, *(self.random.randrange(self.SIZES[record_type] + 12) for _ in range(4))
        )
        return f"{self.PREFIXES[record_type]}-{number}"

    def alert(self, record_id: str) -> Record:
        product = self.pick(*self.PRODUCTS)
        tenant = self.pick(*self.TENANTS)
        host = self.pick(*self.HOSTS)
        detection_name = self.pick(*self.DETECTIONS)
        event_time = self.time()
        payload = {"agentId": self.pick(None, None, "", self.random.randrange(25))}
        if product == "FortiSIEM":
            payload |= {
                "incidentTitle": detection_name,
                "eventSeverity": self.loose(self.pick(None, -1, 3, 4, 6, 7, 9, 10, 11)),
                "incidentStatus": self.loose(self.pick(None, 0, 1, 2)),
                "incidentReso": self.loose(self.pick(None, 1, 2, 3)),
                "incidentFirstSeen": self.loose(to_epoch_millis(event_time)),
                "incidentTarget": host
                and f"hostName:, hostName:{host}, hostName:other",
                "incidentClearedTime": self.loose(to_epoch_millis(self.time())),
                "incidentClearedUser": self.pick(*self.USERS),
                "createdAt": "not read for this product",
            }
        elif product == "FortiEDR":
            payload |= {
                "process": detection_name,
                "severity": self.pick(None, "", "High", "CRITICAL", "odd"),
                "firstSeen": event_time and event_time.strftime("%Y-%m-%d %H:%M:%S"),
                "handled": self.loose(self.pick(None, True, False)),
                "classification": self.pick(
                    None, "Malicious", "Safe", "Likely Safe", "safe"
                ),
                "deviceName": host,
            }
        else:
            threat = {
                "threatName": detection_name,
                "confidenceLevel": self.pick(None, "malicious", "suspicious"),
                "analystVerdict": self.pick(
                    None, "true_positive", "false_positive", "undefined"
                ),
                "incidentStatus": self.pick(
                    None, "resolved", "in_progress", "unresolved"
                ),
            }
            review = {"username": self.pick(*self.USERS), "updatedAt": self.iso_time()}
            payload |= {
                "createdAt": self.iso_time(),
                "threatInfo": self.sometimes_null(threat),
                "agentRealtimeInfo": {
                    "agentComputerName": host,
                    "more": {"a.b": [1], "a": {"b": 2}},
                },
                "threatTimeline": self.pick(review, review, None, "text", [review]),
            }
        return alert(record_id, product, tenant, **payload)

    def case(self, record_id: str) -> Record:
        actions = (OPENED, OPENED, CLOSED, CLOSED, "Case closed", "note added", None)
        timestamps = {self.time() for _ in range(self.pick(0, 2, 3, 8))} - {None}
        entries = [
            (timestamp, self.pick(*self.USERS), self.pick(*actions))
            for timestamp in sorted(timestamps)
        ]
        self.random.shuffle(entries)
        soc = {
            "occurred_at": self.iso_time(),
            "assigned_team": self.pick("blue", "red", None),
        }
        return case(
            record_id,
            self.pick(*self.TENANTS, "cases-only"),
            severity_id=self.loose(self.pick(None, 1, 2, 4, 5, 6)),
            state_id=self.loose(self.pick(None, 2, 9, 9)),
            status_id=self.loose(self.pick(None, 0, 1, 2, 3, 4)),
            case_soc_id=self.pick(None, "", *(self.id_of("alert") for _ in range(8))),
            owner=self.sometimes_null({"user_name": self.pick(*self.USERS)}),
            custom_attributes=self.sometimes_null({"soc": soc}),
            modification_history=self.sometimes_null(make_audit_trail(*entries)),
        )

    def run(self, record_id: str) -> Record:
        targets = {
            "alert_id": self.pick(None, None, self.id_of("alert")),
            "case_id": self.pick(None, 7, *(self.id_of("case") for _ in range(4))),
        }
        return run(
            record_id,
            self.pick(*self.TENANTS, "runs-only"),
            workflow=self.sometimes_null(
                {"name": self.pick("auto-close-incident", "enrich")}
            ),
            status=self.pick(
                None, "FINISHED", "FINISHED", "FINISHED", "finished", "EXECUTING"
            ),
            started_at=self.loose(to_epoch_seconds(self.time())),
            completed_at=self.loose(self.pick(0, to_epoch_seconds(self.time()))),
            execution_argument=self.pick(
                None, "[]", "null", *[json.dumps(targets)] * 9
            ),
        )

    def system(self, record_id: str) -> Record:
        return system(
            record_id,
            self.pick(*self.TENANTS, "systems-only"),
            hostname=self.pick(
                *(host for host in self.HOSTS if host != "lone"), "quiet"
            ),
            sensor=self.pick(None, *self.PRODUCTS),
            enrolled_at=self.iso_time(),
            retired_at=self.pick(
                None, self.iso_time(), self.iso_time(), self.iso_time()
            ),
        )

    def any_record(self, record_type: str, record_id: str) -> Record:
        record = getattr(self, record_type)(record_id)
        if self.random.random() < 0.03:
            record["payload"] = self.pick(
                "{}", "[]", "null", "7", json.dumps([record["payload"]])
            )
        return record

    def damaged(self, record: Record) -> dict[str, Any]:
        """Return a field override that deliberately corrupts a delivery."""
        payload_json = json.dumps(record["payload"])
        unparseable_values = {
            "eventSeverity": 7.5,
            "handled": "partly",
            "createdAt": "2024-02-30T10:00:00Z",
            "state_id": "",
            "modification_history": self.pick({"latest": {}}, []),
            "execution_argument": self.pick("", "{} {}"),
            "retired_at": "2024-05-01",
        }
        null_column = self.pick(
            "record_id", "tenant_id", "source_product", "source_event_time", "payload"
        )
        return self.pick(
            {null_column: None},
            {"feed": self.pick("heartbeat", record["feed"].upper())},
            {
                "payload": self.pick(
                    "", payload_json[:-1], payload_json + " trailing", "<html>"
                )
            },
            {"payload": unparseable_values},
        )

    def delivery(self, delivery_id: int) -> Record:
        record_type = self.pick(
            "alert", "alert", "alert", "case", "case", "run", "system"
        )
        record = self.any_record(record_type, self.id_of(record_type))
        polled_at = LOADED_AT + timedelta(hours=8 * self.random.randint(-2, 9))
        overrides = {
            "source_event_time": polled_at
            - timedelta(minutes=self.pick(-5, 10, 1440, 1441))
        }
        if self.random.random() < 0.2:
            overrides |= self.damaged(record)
        return delivery(delivery_id, polled_at, record, **overrides)


def awkward(seed: int) -> DataSet:
    """Generate nulls, ties, hot keys, boundary values and duplicate, late or corrupt deliveries."""
    generator = _EdgeCaseGenerator(seed)
    stored_records = [
        generator.any_record(record_type, f"{generator.PREFIXES[record_type]}-{number}")
        for record_type, size in generator.SIZES.items()
        for number in range(size)
    ]
    deliveries = [generator.delivery(number) for number in range(260)]
    deliveries += generator.random.choices(deliveries, k=40)
    generator.random.shuffle(deliveries)
    return DataSet(stored_records, deliveries)
