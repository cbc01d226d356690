from dataclasses import replace

import pytest

from annals.basketball.model import (
    DIMENSION_SPEC,
    HISTORY_ONLY_SPEC,
    PLAYER_SPEC,
    SCORING_TIER_SPEC,
    SNAPSHOT_SCHEMA,
)


def test_snapshot_columns_reflect_spec_options():
    assert list(PLAYER_SPEC.snapshot_columns) == SNAPSHOT_SCHEMA.names
    assert HISTORY_ONLY_SPEC.snapshot_columns[-2:] == ("season_stats", "current_season")


@pytest.mark.parametrize(
    ("spec", "change", "message"),
    [
        (SCORING_TIER_SPEC, {"thresholds": ((10, "low"), (20, "high"))}, "descending"),
        (SCORING_TIER_SPEC, {"thresholds": ()}, "descending"),
        (PLAYER_SPEC, {"keys": ()}, "non-empty tuple"),
        (PLAYER_SPEC, {"keys": "id"}, "non-empty tuple"),
        (PLAYER_SPEC, {"measures": ("gp",)}, "tier measure"),
        (PLAYER_SPEC, {"attributes": ("pts",)}, "more than one role"),
        (DIMENSION_SPEC, {"tracked": ()}, "at least one"),
    ],
)
def test_invalid_specs_are_rejected(spec, change, message):
    with pytest.raises(ValueError, match=message):
        replace(spec, **change)
