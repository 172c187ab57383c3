"""Build fact tables by joining staged cases, alerts, runs and systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchfloor.feeds import FORTI_EDR
from watchfloor.functions import utc
from watchfloor.functions.caching import built_once
from watchfloor.functions.labels import shift_name
from watchfloor.operators import joins
from watchfloor.operators.sizing import can_broadcast
from watchfloor.rules import DEFAULT_RULES, Rules

# Columns of the published tables, in output order.
INCIDENT_COLUMNS = (
    "source_case_id",
    "tenant_id",
    "severity",
    "status",
    "occurred_at",
    "opened_at",
    "closed_at",
    "case_outcome",
    "assigned_team",
    "assigned_analyst",
    "closed_by",
    "auto_closed_by_run_id",
    "closure_mode",
    "first_alert_at",
    "mttd_minutes",
    "mttr_minutes",
)
ALERT_COLUMNS = (
    "source_alert_id",
    "tenant_id",
    "source_product",
    "system_id",
    "detection_name",
    "severity",
    "event_at",
    "triage_status",
    "resolution",
    "linked_case_id",
    "reviewed_at",
    "reviewed_by_analyst",
    "review_shift_name",
    "review_shift_date",
    "event_date_utc",
    "metric_month",
    "escalated_to_incident",
)

# Optional column on alert facts that holds the number of fact rows each row represents.
WEIGHT_COLUMN = "fact_rows"


def _select_in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Select the columns listed in ``order``, skipping any that ``df`` doesn't have."""
    return df.select(*(name for name in order if name in df.columns))


def closure_mode(rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a staged case's closure as automation, analyst or open from its audit trail only."""
    return (
        F.when(F.col("close_principal") == rules.automation_account, "automation")
        .when(F.col("closed_at").isNotNull(), "analyst")
        .otherwise("open")
    )


def with_first_alert(
    cases: DataFrame, alerts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``first_alert_at``: the referenced alert's time, or null if it precedes ``occurred_at``.

    A case references one alert and alert ids are unique, so the join needs no aggregation.
    """
    keys = rules.match_on("source_alert_ref")
    keyed_alerts = alerts.withColumnRenamed("source_alert_id", "source_alert_ref")
    joined = cases.join(
        joins.disable_broadcast(keyed_alerts.select(*keys, "event_at")), keys, "left"
    )
    detected_at = F.when(F.col("event_at") >= F.col("occurred_at"), F.col("event_at"))
    return joined.select(*cases.columns, detected_at.alias("first_alert_at"))


def auto_close_runs(runs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the smallest successful auto-close run id for each case that has one."""
    return (
        runs.filter(
            (F.col("workflow_name") == rules.auto_close_workflow)
            & (F.col("result_status") == "success")
            & F.col("case_id").isNotNull()
        )
        .withColumnRenamed("case_id", "source_case_id")
        .groupBy(*rules.match_on("source_case_id"))
        .agg(F.min("source_run_id").alias("closing_run_id"))
    )


def fact_incidents(
    cases: DataFrame,
    alerts: DataFrame | None,
    runs: DataFrame | None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per case, with its closure mode and minutes to detect and to resolve.

    A case reopened after its last closure has a negative time to resolve. The detection columns
    are omitted if ``alerts`` is None, and ``auto_closed_by_run_id`` is omitted if ``runs`` is None.
    """
    mode = closure_mode(rules)
    derived_columns = {
        "closed_by": F.col("close_principal"),
        "closure_mode": mode,
        "mttr_minutes": utc.minutes_between("opened_at", "closed_at"),
    }
    if alerts is not None:
        cases = with_first_alert(cases, alerts, rules)
        derived_columns["mttd_minutes"] = utc.minutes_between(
            "occurred_at", "first_alert_at"
        )
    if runs is not None:
        cases = cases.join(
            auto_close_runs(runs, rules), rules.match_on("source_case_id"), "left"
        )
        derived_columns["auto_closed_by_run_id"] = F.when(
            mode == "automation", F.col("closing_run_id")
        )
    return _select_in_order(cases.withColumns(derived_columns), INCIDENT_COLUMNS)


def _case_alert_refs(cases: DataFrame) -> DataFrame:
    return cases.withColumnsRenamed(
        {"source_alert_ref": "source_alert_id", "source_case_id": "linked_case_id"}
    )


def _case_review_refs(cases: DataFrame, rules: Rules) -> DataFrame:
    keys = rules.match_on("source_alert_id")
    return _case_alert_refs(cases).select(
        *keys, "linked_case_id", "opened_at", "assigned_analyst"
    )


def split_alerts_by_case_ref(
    alerts: DataFrame,
    cases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    case_count: int | None = None,
) -> Sequence[DataFrame]:
    """Split alerts with a Bloom filter into those that a case may reference and the rest.

    ``cases`` should be materialized, and ``case_count`` is its row count if known. The result is
    empty if the cases can be broadcast, since the join then doesn't shuffle the alerts.
    """
    case_refs = _case_review_refs(cases, rules)
    if can_broadcast(case_refs):
        return ()
    return joins.bloom_split(
        alerts, "source_alert_id", case_refs, "source_alert_id", case_count
    )


def attach_cases(
    alerts: DataFrame,
    cases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    most_cases: int | None = None,
    *,
    stored: bool = False,
    sieved: Sequence[DataFrame] = (),
) -> DataFrame:
    """Left join alerts to the cases that reference them; ``linked_case_id`` is null if none does.

    ``most_cases`` is an upper bound on cases per alert, which may avoid a count. Set ``stored`` if
    both inputs are materialized and cheap to scan twice, so unreferenced alerts skip the shuffle.
    If the alerts are already split by referenced id, pass the two DataFrames as ``sieved``.
    """
    keys = rules.match_on("source_alert_id")
    case_refs = _case_review_refs(cases, rules)

    def join_cases(df: DataFrame) -> DataFrame:
        return joins.skew_left_join(
            df, case_refs, keys, unique=True, most_matches=most_cases
        )

    if stored and not sieved:
        sieved = split_alerts_by_case_ref(alerts, cases, rules)
    if not sieved:
        return join_cases(alerts)
    candidates, unreferenced = sieved
    return join_cases(candidates).unionByName(unreferenced, allowMissingColumns=True)


def resolve_systems(
    alerts: DataFrame,
    systems: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_systems: int | None = None,
) -> DataFrame:
    """Left join alerts to systems on hostname, regardless of each system's monitoring period."""
    keys = rules.match_on("hostname")
    return joins.skew_left_join(
        alerts, systems.select(*keys, "system_id"), keys, most_matches=max_systems
    )


@built_once
def effective_review(rules: Rules) -> dict[str, Column]:
    """Return the review time, analyst and shift columns for alerts joined to their cases.

    FortiEDR doesn't record reviews, so its alerts are treated as reviewed by the case's assigned
    analyst when the case was opened.
    """
    inherits_review = F.col("source_product") == FORTI_EDR
    review_time = F.when(inherits_review, F.col("opened_at")).otherwise(
        F.col("reviewed_at")
    )
    analyst = F.when(inherits_review, F.col("assigned_analyst")).otherwise(
        F.col("reviewed_by")
    )
    return {
        "reviewed_at": review_time,
        "reviewed_by_analyst": analyst,
        "review_shift_name": shift_name(review_time, rules),
        "review_shift_date": utc.to_utc_date(review_time),
    }


@built_once
def alert_calendar() -> dict[str, Column]:
    return {
        "event_date_utc": utc.to_utc_date("event_at"),
        "metric_month": utc.month_of("event_at"),
    }


def _derive_alert_columns(
    df: DataFrame, is_escalated: Column, rules: Rules
) -> DataFrame:
    """Add the fact columns that can be derived from the available staged columns."""
    derived_columns = {"escalated_to_incident": is_escalated}
    if "triage_status" in df.columns:
        derived_columns["triage_status"] = F.when(is_escalated, "escalated").otherwise(
            F.col("triage_status")
        )
    if "event_at" in df.columns:
        derived_columns |= alert_calendar()
    if "reviewed_at" in df.columns:
        derived_columns |= effective_review(rules)
    return df.withColumns(derived_columns)


def fact_alerts(
    alerts: DataFrame,
    cases: DataFrame,
    systems: DataFrame,
    rules: Rules = DEFAULT_RULES,
    most_cases: int | None = None,
    max_systems: int | None = None,
    *,
    stored: bool = False,
    sieved: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row per alert, referencing case and matching system.

    The joins fan out: an alert with two cases and two systems produces four rows. If the alerts
    were staged with a subset of columns, only the fact columns derivable from those are returned.
    """
    with_cases = attach_cases(
        alerts, cases, rules, most_cases, stored=stored, sieved=sieved
    )
    with_systems = resolve_systems(with_cases, systems, rules, max_systems)
    enriched = _derive_alert_columns(
        with_systems, F.col("linked_case_id").isNotNull(), rules
    )
    return _select_in_order(enriched, ALERT_COLUMNS)


def weighted_alert_facts(
    alerts: DataFrame,
    cases: DataFrame,
    systems: DataFrame,
    rules: Rules = DEFAULT_RULES,
    most_cases: int | None = None,
) -> DataFrame:
    """Return alert facts for counting; each row represents ``fact_rows`` rows differing only by id.

    A hostname with many systems and many alerts fans out to one fact row per pair. Joining
    pre-aggregated counts instead keeps the cost proportional to the input, whatever the fan-out.
    """
    if "reviewed_at" in alerts.columns:
        # An alert can inherit a different review from each case, so cases can't be pre-aggregated.
        with_cases = attach_cases(alerts, cases, rules, most_cases)
        case_count = F.when(F.col("linked_case_id").isNotNull(), 1)
    else:
        keys = rules.match_on("source_alert_id")
        cases_per_alert = (
            _case_alert_refs(cases).groupBy(*keys).agg(F.count("*").alias("cases"))
        )
        with_cases = alerts.join(cases_per_alert, keys, "left")
        case_count = F.col("cases")

    host_keys = rules.match_on("hostname")
    systems_per_host = systems.groupBy(*host_keys).agg(
        F.min("system_id").alias("system_id"), F.count("*").alias("systems")
    )
    enriched = _derive_alert_columns(with_cases, case_count.isNotNull(), rules)
    weight = F.coalesce(case_count, F.lit(1)) * F.coalesce("systems", F.lit(1))
    weighted = joins.join_aggregate(enriched, systems_per_host, host_keys).withColumn(
        WEIGHT_COLUMN, weight
    )
    return _select_in_order(weighted, (*ALERT_COLUMNS, WEIGHT_COLUMN))


def row_weight(alerts: DataFrame) -> Column:
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in alerts.columns else F.lit(1)


def count_alerts(alerts: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate for the weighted fact row count, optionally filtered by ``condition``."""
    weight = row_weight(alerts)
    filtered_weight = weight if condition is None else F.when(condition, weight)
    return F.coalesce(F.sum(filtered_weight), F.lit(0))


def fact_automation_runs(runs: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return one row per run, with its runtime and whether it auto-closed an incident."""
    # A run references one case, so it matches at most one incident and the join can't fan out.
    closing_runs = incidents.select(
        F.col("auto_closed_by_run_id").alias("source_run_id"),
        F.lit(True).alias("credited"),
    )
    runtime_micros = utc.micros_between("started_at", "ended_at")
    return runs.join(closing_runs, "source_run_id", "left").select(
        "source_run_id",
        "tenant_id",
        "workflow_name",
        "started_at",
        "ended_at",
        "result_status",
        F.col("alert_id").alias("related_alert_id"),
        F.col("case_id").alias("related_case_id"),
        # Subtracting the timestamps directly would use wall-clock time in the session time zone.
        (F.expr("INTERVAL '0.000001' SECOND") * runtime_micros).alias(
            "runtime_interval"
        ),
        (runtime_micros / utc.MICROS_PER_SECOND).alias("runtime_seconds"),
        F.col("credited").isNotNull().alias("auto_closed_incident"),
    )


def fact_customer_systems(systems: DataFrame) -> DataFrame:
    """Add ``still_monitored``, which is false if ``monitored_to`` is set, even to a future date."""
    return systems.withColumn("still_monitored", F.col("monitored_to").isNull())
