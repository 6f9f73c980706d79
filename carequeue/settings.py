"""Site-configurable settings: the run date, lookback periods and scope filters."""

from __future__ import annotations

import hashlib
import json
import tomllib
from dataclasses import asdict, dataclass, field, fields
from datetime import date
from pathlib import Path

# Scheduling statuses of referrals that are booked, already in progress, or should not be booked.
HANDLED_SCHEDULING_STATUSES = (
    "All Visits Complete",
    "All Visits Scheduled",
    "Called 1x",
    "Called 2x",
    "Called 3x",
    "Clinical Review Pending",
    "Clinical Review Missing",
    "Do Not Schedule",
    "External - Info relayed",
    "External - Scheduled",
    "Information Needed",
    "Not currently credentialed with payor - contracting in process",
    "Patient Refusal",
    "Pending Final Scheduling",
    "1st Txt Msg",
    "2nd Txt Msg",
)

# Codes of orders that outreach does not schedule, such as lab work, nursing care and medication.
OUT_OF_SCOPE_ORDER_TYPES = (
    3,
    6,
    7,
    10,
    16,
    17,
    18,
    26,
    35,
    43,
    46,
    59,
    63,
    105,
    999,
    1001,
    1002,
    1007,
)
OUT_OF_SCOPE_ORDER_CLASSES = (
    "1",
    "2",
    "3",
    "4",
    "6",
    "9",
    "10",
    "11",
    "12",
    "13",
    "23",
    "43",
)
OUT_OF_SCOPE_PROCEDURE_CATEGORIES = (
    "27",
    "34",
    "41",
    "58",
    "78",
    "83",
    "84",
    "88",
    "93",
    "94",
    "95",
    "97",
    "150",
)

# Names of order types that some sites also exclude. They are included by default.
OPTIONAL_ORDER_TYPE_NAMES = (
    "Audiology",
    "Card Rehab",
    "Cardiac Cath",
    "Cardiac Services",
)

REFERRAL_RULES = ("recent", "living", "status_open")
ORDER_RULES = ("type_ok", "class_ok", "category_ok", "unexpired")
REPORTING_GROUPS = ("rpt_grp_six", "rpt_grp_seven")

_LIST_ITEM_TYPES = {
    "excluded_scheduling_statuses": str,
    "excluded_order_types": int,
    "excluded_order_classes": str,
    "excluded_procedure_categories": str,
    "excluded_order_type_names": str,
    "switched_off": str,
}


@dataclass(frozen=True)
class Settings:
    """Configuration for a single run.

    Attributes:
        run_date: The as-of date of the run. It is resolved once, so a run can safely continue past midnight.
        referral_lookback_days: Number of days a referral stays on the worklist after its entry date.
        coverage_lookback_days: Number of days an insurance span is still considered after its end date.
        deceased_code: Living status code of deceased patients, who must not be contacted.
        excluded_scheduling_statuses: Statuses to filter out. Like all ``excluded_`` lists, it has no effect when empty.
        referred_orders_only: Limit the order stage to the cohort's orders. This does not affect the worklist.
        region_group: The reporting group column that holds a location's region.
        campus_group: The reporting group column that holds a location's campus.
        mobile_contact_type: With ``mobile_contact_priority``, identifies the mobile phone among a patient's contacts.
        ignore_case: Make string filters case-insensitive, as in a database with a case-insensitive collation.
        switched_off: Names of rules from ``REFERRAL_RULES`` and ``ORDER_RULES`` to disable, so every row passes them.
    """

    run_date: date = field(default_factory=date.today)
    referral_lookback_days: int = 365
    coverage_lookback_days: int = 365
    deceased_code: int = 2
    excluded_scheduling_statuses: tuple[str, ...] = HANDLED_SCHEDULING_STATUSES
    excluded_order_types: tuple[int, ...] = OUT_OF_SCOPE_ORDER_TYPES
    excluded_order_classes: tuple[str, ...] = OUT_OF_SCOPE_ORDER_CLASSES
    excluded_procedure_categories: tuple[str, ...] = OUT_OF_SCOPE_PROCEDURE_CATEGORIES
    excluded_order_type_names: tuple[str, ...] = ()
    referred_orders_only: bool = False
    region_group: str = "rpt_grp_six"
    campus_group: str = "rpt_grp_seven"
    mobile_contact_type: int = 1
    mobile_contact_priority: int = 1
    ignore_case: bool = False
    switched_off: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Cast list items to the type of the column they are compared with, so that class '01' never equals 1.
        for name, item_type in _LIST_ITEM_TYPES.items():
            values = getattr(self, name)
            if isinstance(values, str):
                raise ValueError(
                    f"{name} must be a list, not the single text {values!r}"
                )
            object.__setattr__(self, name, tuple(item_type(value) for value in values))
        if unknown := set(self.switched_off) - {*REFERRAL_RULES, *ORDER_RULES}:
            raise ValueError(f"cannot switch off unknown rules: {sorted(unknown)}")
        if unknown := {self.region_group, self.campus_group} - set(REPORTING_GROUPS):
            raise ValueError(f"unknown reporting groups: {sorted(unknown)}")
        if min(self.referral_lookback_days, self.coverage_lookback_days) < 0:
            raise ValueError("a look-back period cannot be negative")

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a TOML file keyed by attribute name. Omitted keys keep their defaults."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if unknown := set(values) - {attribute.name for attribute in fields(cls)}:
            raise ValueError(f"unknown settings in {path}: {sorted(unknown)}")
        return cls(**values)

    def fingerprint(self) -> str:
        """Return a short hash that changes whenever any setting does."""
        return hashlib.sha256(
            json.dumps(asdict(self), default=str).encode()
        ).hexdigest()[:16]


# Jobs called without settings use this fixed run date, so their results are reproducible.
# Scheduled runs pass their own ``Settings()``, whose run date is today.
DEFAULTS = Settings(run_date=date(2024, 6, 30))
