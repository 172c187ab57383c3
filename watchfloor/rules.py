"""Configurable business rules that vary between security operations centres."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Rules for building fact tables from cases, runs and alerts.

    Attributes:
        automation_account: The service account that automation uses to close cases.
        auto_close_workflow: The workflow whose successful runs close cases.
        day_starts, evening_starts, night_starts: The UTC hour at which each shift begins.
        tenant_scoped: Whether to include ``tenant_id`` in join keys. By default, IDs and hostnames
            join across tenants, so alerts on a hostname shared by two tenants are double-counted.
    """

    automation_account: str = "shuffle-bot"
    auto_close_workflow: str = "auto-close-incident"
    day_starts: int = 6
    evening_starts: int = 14
    night_starts: int = 22
    tenant_scoped: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.day_starts < self.evening_starts < self.night_starts <= 24:
            raise ValueError(
                "Shifts must start in the order day, evening, night within one day"
            )

    def match_on(self, column: str) -> list[str]:
        """Return the join keys for ``column``, including ``tenant_id`` when tenant-scoped."""
        return [column, "tenant_id"] if self.tenant_scoped else [column]


DEFAULT_RULES = Rules()
