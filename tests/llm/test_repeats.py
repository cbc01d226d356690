import random

import pytest

from annals.llm.repeats import SuffixIndex, remove_repeats
from tests.helpers import to_multiset
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def expected(rows, min_length):
    results = plain.without_repeats([text for _, text in rows], min_length)
    return to_multiset(
        (doc_id, size, size - len(deduplicated), runs, deduplicated)
        for (doc_id, text), (runs, deduplicated) in zip(rows, results)
        for size in [len((text or "").encode())]
    )


def generate_overlapping_texts(seed, count):
    """Concatenate overlapping slices of a few source texts to produce matches of varying length."""
    rng = random.Random(seed)
    sources = [generate_text(1, 900), generate_text(2, 60), "ab" * 150, "\0" * 300]

    def sample_fragment():
        source = rng.choices(sources, [9, 2, 1, 1])[0]
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(300)] + generate_text(
            rng.random(), rng.randrange(9)
        )

    return [
        (doc_id, "".join(sample_fragment() for _ in range(doc_id % 5)))
        for doc_id in range(count)
    ]


@pytest.mark.parametrize(
    ("common", "contexts_per_task"), [(500, 100_000), (0, 100_000), (2, 3)]
)
def test_remove_repeats_matches_brute_force(
    spark, monkeypatch, common, contexts_per_task
):
    monkeypatch.setattr("annals.llm.repeats.COMMON_PREFIX_COPIES", common)
    monkeypatch.setattr("annals.llm.repeats.BLOCK_BYTES", 3_000)
    monkeypatch.setattr("annals.llm.repeats.MAX_CONTEXTS_PER_TASK", contexts_per_task)
    passage = "".join(random.Random(0).choices("abcdefgh", k=800))
    boundary_cases = [
        passage[:200],
        f"x{passage[:200]}y",
        f"1{passage[200:399]}2",
        f"3{passage[200:399]}4",
    ]
    boundary_cases += [
        passage[400:500],
        passage[500:600],
        passage[400:600],
        "z" * 200,
        "y" * 201,
    ]
    rows = (
        generate_overlapping_texts(0, 40)
        + list(enumerate(boundary_cases, 100))
        + EDGE_CASE_ROWS
    )
    assert to_multiset(remove_repeats(documents(spark, rows))) == expected(rows, 200)


def test_index_levels_merge_like_binary_counter_and_persist_across_reopens(
    spark, tmp_path
):
    rows = generate_overlapping_texts(1, 30)
    level_sizes = []
    for batch in (rows[:8], [], rows[8:16], rows[16:24], rows[24:]):
        index = SuffixIndex(spark, str(tmp_path), min_length=50, buckets=2)
        index.add(documents(spark, batch))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert to_multiset(index.without_repeats()) == expected(rows, 50)
    for level_dir in tmp_path.glob("level-*"):
        files = list(level_dir.glob("*.parquet"))
        assert len(files) <= 2
        for file in files:
            prefixes = [row.prefix for row in spark.read.parquet(str(file)).collect()]
            assert prefixes == sorted(prefixes)
    with pytest.raises(ValueError, match="50 bytes"):
        SuffixIndex(spark, str(tmp_path))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, []), batches=2).isEmpty()
