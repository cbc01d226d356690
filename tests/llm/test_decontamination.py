"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from annals.llm import decontamination
from annals.llm.decontamination import drop_contaminated, flag_contaminated
from tests.helpers import to_multiset, create_df, get_physical_plan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} pears, while {} waits at home. If {} gives {} all "
    "the pears and walks {} {} back, how far has {} walked in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "miles", 12, "Bo", "Ana", "Bo", 3, "miles", "Ana"
)
CONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Émile", "4.5", "km", "seven", "Di", "Émile", "Di", "4.5", "km", "Émile"
)
INCONSISTENT_VARIANT = QUESTION_TEMPLATE.format(
    "Cy", 4, "km", 9, "Di", "Ed", "Flo", 8, "hours", "Gus"
)
NUMERIC_TEXT = " ".join(map(str, range(100, 120)))
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, NUMERIC_TEXT),
    (3, None),
    (4, "too short"),
]
BENCHMARK_ITEMS += [(None, generate_text(5, 9)), (6, "What is the capital of Elbonia?")]


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_flags_verbatim_and_reparameterised_items(
    spark, benchmark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(
        "annals.llm.decontamination.MAX_BROADCAST_WINDOWS", broadcast_limit
    )
    verbatim = (True, 1, False)
    reparameterised = (True, 1, True)
    clean = (False, None, False)
    cases = [
        (ORIGINAL_QUESTION, verbatim),
        (ORIGINAL_QUESTION.lower(), verbatim),
        (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), verbatim),
        (ORIGINAL_QUESTION[:100], verbatim),
        (generate_text(0, 40_000) + " " + ORIGINAL_QUESTION, verbatim),
        (CONSISTENT_VARIANT, reparameterised),
        (f"{CONSISTENT_VARIANT} {ORIGINAL_QUESTION}", reparameterised),
        (INCONSISTENT_VARIANT, clean),
        (ORIGINAL_QUESTION[:45], clean),
        (NUMERIC_TEXT, (True, 2, False)),
        (" ".join(map(str, range(200, 220))), clean),
        (generate_text(5, 9), (True, None, False)),
        ("too short", clean),
        ("what is the capital of ELBONIA", (True, 6, False)),
        ("What is the capital of Ruritania?", clean),
        ("What is the capital of it, and is the capital of Elbonia big?", clean),
    ]
    rows = [
        (i, f"{generate_text(99, 20)} {text} {generate_text(98, 20)}")
        for i, (text, _) in enumerate(cases)
    ]
    flagged_df = flag_contaminated(documents(spark, rows), benchmark).orderBy("doc_id")
    actual = flagged_df.select("contaminated", "item_id", "reparameterised").collect()
    assert list(map(tuple, actual)) == [expected for _, expected in cases]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(flagged_df)
    )


@pytest.mark.parametrize("broadcast_limit", [500_000, 0])
def test_parameter_heavy_items_match_on_full_template(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    template = "Convert {} miles to kilometers and 12 pounds to kilograms for Ana"
    other_numbers = " ".join(map(str, range(200, 220)))
    items = [(1, template.format(5)), (2, f"What is the mean of {NUMERIC_TEXT}?")]
    items += [(3, "Add 1 1 1 1 1 1 and then halve")]
    clean = (0, None, False)
    cases = [
        (template.format(5), (1, 1, False)),
        (template.format(7), (1, 1, True)),
        (template.format(7).replace("for", "with"), clean),
        (f"What is the mean of {other_numbers}?", (1, 2, True)),
        (other_numbers, clean),
        ("Add 2 2 2 2 2 2 and then halve", (1, 3, True)),
        ("Add 2 3 4 5 6 7 and then halve", clean),
    ]
    rows = [
        (i, f"{generate_text(99, 20)} {text} {generate_text(98, 20)}")
        for i, (text, _) in enumerate(cases)
    ]
    benchmark_df = create_df(spark, items, "item_id bigint, text string")
    flagged_df = flag_contaminated(documents(spark, rows), benchmark_df).orderBy(
        "doc_id"
    )
    actual = flagged_df.select("n_items", "item_id", "reparameterised").collect()
    assert list(map(tuple, actual)) == [expected for _, expected in cases]


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(spark, benchmark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (906, ORIGINAL_QUESTION),
            (None, CONSISTENT_VARIANT),
            (None, CONSISTENT_VARIANT),
        ],
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark)) == to_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )
    counts = to_multiset(flag_contaminated(docs_df, benchmark).select("n_items"))
    assert counts == {(0,): len(EDGE_CASE_ROWS), (1,): 3}


def test_detects_heavily_duplicated_contamination_without_broadcast(
    spark, benchmark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 0)
    docs_df = documents(
        spark,
        [(1, CONSISTENT_VARIANT)] * 20
        + [(2, INCONSISTENT_VARIANT)] * 20
        + [(3, ORIGINAL_QUESTION)],
    )
    tagged_df = docs_df.withColumn("tags", F.create_map(F.lit("kind"), "doc_id"))
    assert to_multiset(drop_contaminated(tagged_df, benchmark).select("tags.kind")) == {
        (2,): 20
    }


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "FILTER_CELLS", 256)
    windows_df = spark.range(100_000).withColumn("window", F.xxhash64("id"))
    filtered_df = decontamination._bloom_filter_windows(
        windows_df, windows_df.where("id < 1000")
    )
    assert filtered_df.where("id < 1000").count() == 1_000
    assert filtered_df.count() < 2_000


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark.limit(0)
        ).count()
        == 1
    )
