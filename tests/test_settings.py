from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from carequeue.functions.dates import last_month_ends
from carequeue.session import RUNTIME_DEFAULTS, apply_defaults
from carequeue.settings import DEFAULTS, Settings


def test_run_date_defaults_to_today():
    assert Settings().run_date == date.today()


def test_config_file_overrides_defaults_and_casts_lists_to_column_type(tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text(
        'run_date = 2024-02-29\nexcluded_order_classes = [1, "02"]\nexcluded_order_types = ["7"]\n'
    )
    overrides = dict(
        run_date=date(2024, 2, 29),
        excluded_order_classes=("1", "02"),
        excluded_order_types=(7,),
    )
    assert Settings.from_file(config_path) == Settings(**overrides)


def test_rejects_unknown_setting(tmp_path):
    config_path = tmp_path / "site.toml"
    config_path.write_text("lookback = 30\n")
    with pytest.raises(ValueError, match="lookback"):
        Settings.from_file(config_path)


@pytest.mark.parametrize(
    "change",
    [
        dict(switched_off=["deceased"]),
        dict(campus_group="rpt_grp_nine"),
        dict(referral_lookback_days=-1),
        dict(excluded_scheduling_statuses="Ready"),
    ],
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        Settings(**change)


def test_fingerprint_changes_only_when_settings_change():
    assert replace(DEFAULTS).fingerprint() == DEFAULTS.fingerprint()
    assert replace(DEFAULTS, ignore_case=True).fingerprint() != DEFAULTS.fingerprint()


def test_last_month_ends_includes_given_date_only_if_month_end():
    assert last_month_ends(date(2024, 2, 29), 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]
    assert last_month_ends(date(2024, 2, 28), 1) == [date(2024, 1, 31)]


def test_apply_defaults_preserves_user_config(spark):
    session = spark.newSession()
    overridden_key, *other_keys = RUNTIME_DEFAULTS
    session.conf.set(overridden_key, "false")
    apply_defaults(session)
    assert session.conf.get(overridden_key) == "false"
    assert all(session.conf.get(key) == RUNTIME_DEFAULTS[key] for key in other_keys)
