"""Synthetic data for a six-player league, with hand-computed snapshots and SCD intervals."""

from __future__ import annotations

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from annals.basketball.model import SEASON_SCHEMA
from tests.helpers import create_df


def season(name, year, pts, height="6-6", college=None) -> tuple:
    return (name, height, college, "X", "1995", "Undrafted", year, 70, pts, 5.0, 2.5)


SEASONS = [
    season("Ana", 1996, 30.0, "6-6", "North"),
    season("Ana", 1997, 28.0, "6-6", "North"),
    season("Ana", 2000, 22.5, "6-7", None),
    *(
        season("Bo", 1996 + i, pts)
        for i, pts in enumerate([10.0, 15.0, 20.0, 20.5, 25.0])
    ),
    season("Cy", 1997, 0.0),
    season("Cy", 1998, 4.0),
    *(season("Di", 1997 + i, pts) for i, pts in enumerate([12.0, 16.0, 12.0])),
    season("Ed", 2000, None),
    season("Flo", 1999, 3.0, college=None),
    season("Flo", 2000, 11.0, college="Lake"),
]

CLOSED_IN_1999 = [
    ("Ana", "star", True, 1996, 1997),
    ("Bo", "bad", True, 1996, 1996),
    ("Bo", "average", True, 1997, 1997),
    ("Bo", "good", True, 1998, 1998),
    ("Cy", "bad", True, 1997, 1998),
    ("Di", "average", True, 1997, 1997),
    ("Di", "good", True, 1998, 1998),
]
OPEN_IN_1999 = [
    ("Ana", "star", False, 1998, 1999),
    ("Bo", "star", True, 1999, 1999),
    ("Cy", "bad", False, 1999, 1999),
    ("Di", "average", True, 1999, 1999),
    ("Flo", "bad", True, 1999, 1999),
]
EXTENDED_IN_2000 = [("Bo", "star", True, 1999, 2000), ("Cy", "bad", False, 1999, 2000)]
CHANGED_IN_2000 = [
    ("Ana", "star", False, 1998, 1999),
    ("Ana", "star", True, 2000, 2000),
    ("Di", "average", True, 1999, 1999),
    ("Di", "average", False, 2000, 2000),
    ("Flo", "bad", True, 1999, 1999),
    ("Flo", "average", True, 2000, 2000),
]
NEW_IN_2000 = [("Ed", "bad", True, 2000, 2000)]

VERSION_1999 = [(*row, 1999) for row in CLOSED_IN_1999 + OPEN_IN_1999]
VERSION_2000 = [
    (*row, 2000)
    for row in CLOSED_IN_1999 + EXTENDED_IN_2000 + CHANGED_IN_2000 + NEW_IN_2000
]

_keys = st.tuples(st.sampled_from(["", "a", "A", "b"]), st.integers(1995, 2001))

random_seasons = st.dictionaries(
    _keys,
    st.tuples(
        st.sampled_from([None, 0.0, 10.0, 10.5, 21.0]),
        st.sampled_from([None, "6", "7"]),
    ),
    min_size=8,
).map(lambda records: [season(*key, *values) for key, values in records.items()])

random_states = st.dictionaries(
    _keys,
    st.tuples(st.sampled_from([None, "bad"]), st.sampled_from([None, True])),
    min_size=12,
).map(lambda states: [(name, *state, year) for (name, year), state in states.items()])


def seasons(spark: SparkSession, rows: list[tuple] = SEASONS) -> DataFrame:
    return create_df(spark, rows, SEASON_SCHEMA)
