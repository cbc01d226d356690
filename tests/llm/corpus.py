"""Small test corpora built from synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """key node label kept count row words template window values at spans found guess score
    ids start block shared host number column grade""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va zé"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "12 + 34 = 46 \U0001f600"),
    (905, generate_text(905, 60)),
    (905, generate_text(905, 60)),
    (906, generate_text(906, 30)),
    (906, generate_text(907, 30)),
    (None, generate_text(908, 30)),
    (-909, generate_text(909, 40_000)),
]
