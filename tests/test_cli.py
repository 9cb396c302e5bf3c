"""Tests for the CLI settings file."""

import shlex
from pathlib import Path

import pytest
from starmart.plans.dimensions import DEFAULT_STYLE
from starmart.rules import DURATION_CAPS, LoadRules
from starmart.settings import read_settings


def test_example_settings_match_defaults():
    settings = read_settings(Path(__file__).parents[1] / "starmart.example.toml")
    assert (settings.rules, settings.style) == (
        LoadRules(caps=DURATION_CAPS),
        DEFAULT_STYLE,
    )
    assert (settings.force_reload, settings.load_dimensions) == (False, True)


def test_reads_password_from_environment(tmp_path, monkeypatch):
    path = tmp_path / "settings.toml"
    path.write_text(
        'warehouse = "w"\n[source]\nurl = "jdbc:x"\npassword_variable = "TRIAL_WORD"'
    )
    with pytest.raises(ValueError, match="TRIAL_WORD is not set"):
        read_settings(path)
    # Dummy password for this test.
    monkeypatch.setenv("TRIAL_WORD", "hush")
    assert read_settings(path).source.options == {"password": "hush"}


def test_unknown_setting_error_includes_key(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text('source = "s"\nwarehouse = "w"\nforce_relaod = true')
    with pytest.raises(ValueError, match="force_relaod"):
        read_settings(path)
