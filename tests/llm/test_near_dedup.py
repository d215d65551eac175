"""Tests for near-duplicate grouping, verified against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tablewarden.llm.components import find_connected_components
from tablewarden.llm.frames import staging_workspace
from tablewarden.llm.near_dedup import group_near_duplicates, remove_near_duplicates
from tablewarden.llm.shingle_sets import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    collect_sorted,
    generate_words,
    split_words,
)


def shingles(text, shingle_size):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def components(shingle_sets, threshold):
    roots = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and Fraction(overlap, len(left) + len(right) - overlap) >= threshold:
            low, high = sorted((roots[i], roots[j]))
            roots = (
                [low if root == high else root for root in roots]
                if low < high
                else roots
            )
    return roots


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return words


@pytest.mark.parametrize(
    "similarity",
    [Similarity(2), Similarity(5), Similarity(1, 0.5, 64, list_values=1)],
    ids=str,
)
def test_components_match_brute_force_when_groups_exceed_tile_size(spark, similarity):
    rng, shingle_size, texts = random.Random(8), similarity.shingle_words, []
    for length in (3, 5, 6, 9, 12, 25, 60, 130, 400, 3000):
        base = generate_words(rng, length)
        texts += [
            base,
            base,
            base[:-1],
            base[length // 5 :],
            [word.title() for word in base],
        ]
        texts += [
            apply_random_edits(
                rng, base, rng.randint(0, 1 + length // (5 * shingle_size))
            )
            for _ in range(25)
        ]
    for _ in range(40):
        texts.append([*texts[-1][-190:], *generate_words(rng, 10)])
    boilerplate = generate_words(rng, 100)
    texts += [
        boilerplate + generate_words(rng, rng.randint(5, 120)) for _ in range(120)
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)

    rows = collect_sorted(
        group_near_duplicates(
            create_documents_df(spark, texts), similarity, tile_side=8
        )
    )
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    assert [row.n_shingles for row in rows] == list(map(len, shingle_sets))
    assert [row.component_id for row in rows] == components(
        shingle_sets, similarity.exact_threshold
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for scale in range(1, 120):
        for name, overlap in (("at", 4 * scale), ("below", 4 * scale - 1)):
            words = [f"{name}{scale}-{i}" for i in range(5 * scale)]
            texts += [
                " ".join(words[: overlap + scale // 2]),
                " ".join(words[scale // 2 :]),
            ]
    rows = collect_sorted(
        group_near_duplicates(create_documents_df(spark, texts), Similarity(1))
    )
    assert [row.kept for row in rows] == [True, False, True, True] * 119


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (3, None, "x"),
        (4, None, "x"),
        (None, "a b", "x"),
    ]
    input_df = spark.createDataFrame(
        [*rows, (2, "A\tB", "x")], "doc_id int, text string, kept string"
    )
    assert list(map(tuple, collect_sorted(remove_near_duplicates(input_df)))) == rows


def test_long_chain_forms_single_component(spark):
    ids = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(
        [*zip(ids, ids[1:]), (500, 501), (7, 7)], "id long, other long"
    )
    with staging_workspace(spark) as materialize:
        roots = dict(find_connected_components(edges_df, materialize).collect())
    assert roots == dict.fromkeys(range(1, 300), 0) | {501: 500}


def test_rejects_settings_that_would_miss_similar_pairs():
    with pytest.raises(ValueError, match="list_values"):
        Similarity(threshold=0.6)
