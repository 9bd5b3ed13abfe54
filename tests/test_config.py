"""Tests for policy, settings, the example config and the README."""

from __future__ import annotations

from pathlib import Path

import pytest

from headroom import Policy, Settings, load_settings
from headroom.errors import InputError
from headroom.registry import entry_points
from tests.support import on


def test_cutoff_is_one_year_and_three_days_after_as_of_date():
    assert Policy().cutoff == on("2025-10-03")
    assert Policy(as_of=on("2024-02-29")).cutoff == on("2025-03-03")


@pytest.mark.parametrize(
    "values",
    [
        {"as_of": "2024-09-30"},
        {"lookback_days": -1},
        {"dpd_threshold": 0},
        {"near_limit_share": 5},
    ],
)
def test_rejects_invalid_policy_values(values):
    with pytest.raises(InputError, match=next(iter(values))):
        Policy(**values)


def test_none_override_leaves_parameter_unchanged():
    assert Policy(lookback_days=7).but(lookback_days=None, grace_days=0) == Policy(
        lookback_days=7, grace_days=0
    )


def test_example_config_matches_defaults():
    settings = load_settings(Path(__file__).parents[1] / "headroom.example.toml")
    assert settings == Settings(settings.sources, settings.output)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in entry_points() if f"`{name}`" not in readme] == []


def test_rejects_unknown_config_key(tmp_path):
    config_path = tmp_path / "settings.toml"
    config_path.write_text(
        'sources = "a"\noutput = "b"\n[policy]\nlook_back_days = 1\n'
    )
    with pytest.raises(InputError, match="look_back_days"):
        load_settings(config_path)


def test_only_relative_paths_resolve_under_output_dir():
    resolve = Settings("in", "/out").resolve
    assert [resolve(path) for path in ("raw", "/raw", "hdfs:///raw")] == [
        "/out/raw",
        "/raw",
        "hdfs:///raw",
    ]
