import inspect
import json
from dataclasses import replace
from datetime import date

import pytest

from cartcast import MAIN, VARIANT, Settings
from cartcast.jobs import JOBS


@pytest.mark.parametrize("settings", [MAIN, VARIANT, VARIANT.with_trees(max_leaves=8)])
def test_settings_json_round_trip(settings):
    assert Settings.from_json(json.loads(json.dumps(settings.to_json()))) == settings


def test_presets():
    assert (MAIN.trees.n_trees, len(MAIN.threshold_grid), MAIN.threshold_grid[-1]) == (
        1500,
        85,
        94,
    )
    assert (
        VARIANT.trees.n_trees,
        len(VARIANT.threshold_grid),
        VARIANT.threshold_grid[-1],
    ) == (1000, 17, 90)
    assert VARIANT.first_label_day == date(2014, 12, 3)


def test_jobs_default_to_main_or_variant_preset():
    for name, job in JOBS.items():
        if parameter := inspect.signature(job).parameters.get("settings"):
            assert parameter.default == (VARIANT if name.endswith("_variant") else MAIN)


def test_max_depth_respects_max_leaves():
    assert [
        MAIN.with_trees(max_leaves=leaves).trees.max_depth for leaves in (2, 8, 31, 32)
    ] == [1, 3, 4, 5]


@pytest.mark.parametrize(
    "change", [{"window_days": 0}, {"threshold_windows": 0}, {"negative_ratios": (3,)}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(MAIN, **change)
