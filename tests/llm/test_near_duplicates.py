import random

import numpy as np
import pytest

from annals.llm import hyperminhash, near_duplicates
from annals.llm.hyperminhash import SimilarityConfig
from annals.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.helpers import to_multiset
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def generate_sketch_pairs(n_pairs, n_shared, n_exclusive):
    """Return the left sketches, right sketches and set sizes for ``n_pairs`` random set pairs."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_exclusive), np.uint64
    )
    sides = (hashes[:, : n_shared + n_exclusive], hashes[:, n_exclusive:])
    left, right = (hyperminhash.sketch(list(np.sort(side))) for side in sides)
    return left, right, np.full(n_pairs, n_shared + n_exclusive)


def generate_variants(seed, n_words, n_variants, max_edits):
    rng = random.Random(seed)
    base_words = generate_text(seed, n_words).split()
    for _ in range(n_variants):
        edit_positions = {
            rng.randrange(n_words) for _ in range(rng.randint(0, max_edits))
        }
        yield " ".join(
            rng.choice("xy") if i in edit_positions else word
            for i, word in enumerate(base_words)
        )


@pytest.mark.parametrize(("shared", "own"), [(8, 1), (170, 15), (3_000, 1_000)])
def test_jaccard_estimates_are_unbiased_and_bands_collide_at_expected_rate(shared, own):
    left, right, sizes = generate_sketch_pairs(1_000, shared, own)
    jaccard = shared / (shared + 2 * own)
    estimates = hyperminhash.estimate_jaccard(left, right, sizes, sizes)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.005)
    collisions = hyperminhash.band_keys(left, 4) == hyperminhash.band_keys(right, 4)
    assert collisions.mean() == pytest.approx(jaccard**4, abs=0.02)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right, sizes = generate_sketch_pairs(10_000, 0, 400)
    predicted = hyperminhash.expected_collisions(sizes, sizes).sum()
    assert ((left == right) & (left != 0)).sum() == pytest.approx(predicted, rel=0.2)


@pytest.mark.parametrize(("tile_nodes", "words", "percent"), [(256, 5, 80), (3, 3, 85)])
def test_components_match_all_pairs_reference(
    spark, monkeypatch, tile_nodes, words, percent
):
    monkeypatch.setattr("annals.llm.near_duplicates.TILE_NODES", tile_nodes)
    vocabulary = [f"w{i}" for i in range(400)]
    overlapping_texts = [" ".join(vocabulary[i : i + 100]) for i in range(100, 300, 7)]
    borderline_texts = [
        " ".join(vocabulary[:22]),
        " ".join(vocabulary[:19]),
        " ".join(vocabulary[4:22]),
    ]
    short_texts = [
        None,
        "",
        " ",
        "a",
        "A\t",
        "a b",
        "a\x0bB",
        "a\xa0b",
        "É",
        "é",
        "a " * 6,
        "a " * 9,
    ]
    variants = [
        *generate_variants(1, 60, 120, 5),
        *generate_variants(2, 300, 30, 3),
        *generate_variants(3, 12, 20, 2),
    ]
    texts = [*overlapping_texts, *borderline_texts, *short_texts, *variants]
    random.Random(0).shuffle(texts)
    components = plain.find_connected_components(dict(enumerate(texts)), words, percent)
    expected = [
        (
            doc_id,
            len(plain.shingles(text, words)),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id, text in enumerate(texts)
    ]
    result_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(words, percent)
    )
    assert to_multiset(result_df.drop("key")) == to_multiset(expected)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def record_node_count(members_df, scratch):
        node_counts.append(members_df.select("node").distinct().count())
        return original_fn(members_df, scratch)

    node_counts = []
    original_fn = near_duplicates._remaining_seats
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 4)
    monkeypatch.setattr(near_duplicates, "_remaining_seats", record_node_count)
    texts = [
        f"{generate_text(0, 70)} {generate_text(seed, 30)}" for seed in range(1, 100)
    ]
    result_df = group_near_duplicates(
        documents(spark, enumerate([*texts, f"{texts[0]} more"]))
    )
    assert to_multiset(
        result_df.filter("NOT kept").select("doc_id", "component_id")
    ) == to_multiset([(99, 0)])
    assert node_counts == [2]


def test_keeps_one_row_per_component_and_preserves_columns(spark, as_on_a_cluster):
    near_duplicate_rows = [
        (5, EDGE_CASE_ROWS[-1][1] + " more"),
        (None, generate_text(905, 60) + " more"),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, EDGE_CASE_ROWS + near_duplicate_rows)
    )
    assert to_multiset(deduped_df) == to_multiset(documents(spark, set(EDGE_CASE_ROWS)))


def test_salting_does_not_split_large_components(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(near_duplicates, "TILE_NODES", 4)
    near_dupes = [
        (doc_id, f"{generate_text(1, 100)} {doc_id}") for doc_id in range(100, 140)
    ]
    exact_dupes = [(doc_id, generate_text(2, 100)) for doc_id in range(200, 240)]
    repeated_rows = [(300, generate_text(3, 100))] * 40 + [
        (301, f"{generate_text(3, 100)} more")
    ]
    null_text_rows = [(doc_id, None) for doc_id in range(400, 440)]
    result_df = group_near_duplicates(
        documents(spark, near_dupes + exact_dupes + repeated_rows + null_text_rows)
    )
    expected = [
        (doc_id, doc_id // 100 * 100)
        for doc_id, _ in near_dupes + exact_dupes + repeated_rows
    ]
    expected += [(doc_id, doc_id) for doc_id, _ in null_text_rows]
    assert to_multiset(result_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
