import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from gapscope.llm.arrays import lengths_to_offsets
from gapscope.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from gapscope.llm.set_blocks import resolve_components, spanning_links
from gapscope.llm.set_join import JaccardThreshold, Tile
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    sort_rows,
    generate_words,
    table,
    split_words,
)


def make_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_groups(rows, size, similarity):
    sets = [make_shingles(text, size) for _, text in rows]
    inverted_index = defaultdict(list)
    for n, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(n)
    links, threshold = [], Fraction(str(similarity))
    for n, shingles in enumerate(sets):
        overlaps = Counter(
            other
            for shingle in shingles
            for other in inverted_index[shingle]
            if other != n
        )
        links.append(
            {
                m
                for m, k in overlaps.items()
                if k >= threshold * (len(shingles) + len(sets[m]) - k)
            }
        )
    for n, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {n}
        while frontier:
            visited |= frontier
            frontier = set().union(*(links[m] for m in frontier)) - visited
        ids = [rows[m][0] for m in visited if rows[m][0] is not None]
        yield doc_id, len(sets[n]), min(ids, default=None), len(links[n])


def make_near_duplicate_corpus(seed):
    """Build near-duplicates on both sides of the threshold, edit chains, boilerplate and edge cases."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One",
        "É",
        "é",
        "a b",
        "A  b",
        "b a",
        "a " * 9,
        "a " * 30,
    ]
    boilerplate = generate_words(rng, 60)
    for length in (6, 20, 45, 100, 100, 400):
        original = mutated = generate_words(rng, length, rng.choice([4, 5000]))
        for _ in range(rng.choice([8, 40])):
            mutated = apply_random_edits(rng, mutated, 1)
            near_duplicate = apply_random_edits(
                rng, original, rng.randrange(1 + length // 25)
            )
            texts += map(
                " ".join,
                (mutated, near_duplicate, original[: rng.randint(length // 2, length)]),
            )
    texts += [
        " ".join(boilerplate + generate_words(rng, rng.randrange(15)))
        for _ in range(40)
    ]
    rows = [(rng.choice([None, *range(-9, 2000)]), text) for text in texts]
    return rows + rows[::17] + [(None, "only rows without ids")] * 2


@pytest.mark.parametrize(
    ("size", "similarity", "slice_sets"),
    [(4, 0.85, 512), (5, 0.8, 7), (1, 0.5, 20), (3, 1.0, 512)],
)
def test_groups_and_link_counts_match_brute_force(spark, size, similarity, slice_sets):
    rows = make_near_duplicate_corpus(size)
    actual = jaccard_groups(table(spark, rows), size, similarity, slice_sets).collect()
    assert sort_rows(actual) == sort_rows(brute_force_groups(rows, size, similarity))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_words = generate_words(random.Random(8), 200_000)
    short_words = [f"w{n}" for n in range(23)]
    texts = [
        short_words,
        short_words[:20],
        short_words[7:],
        long_words,
        long_words[:-9],
        long_words[:150_000] + long_words[:99:-4],
    ]
    result_df = jaccard_groups(table(spark, enumerate(map(" ".join, texts))), 4, 0.85)
    rows = result_df.orderBy("doc_id").collect()
    assert [row.n_shingles for row in rows[:3]] == [20, 17, 13]
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5]


def test_dedup_keeps_one_row_per_group(spark):
    original = " ".join(generate_words(random.Random(9), 100))
    rows = [
        (5, original),
        (3, original + " more"),
        (3, original + " else"),
        (None, original),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (8, None),
        (9, None),
        (10, ""),
        (3, "unrelated"),
    ]
    deduped_rows = drop_near_duplicates(table(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [3, 3, 7, 8, 9, 10]
    assert sum((row.text or "").startswith(original) for row in deduped_rows) == 1


@pytest.mark.parametrize("slice_sets", [2, 512])
def test_dedup_matches_brute_force_groups_without_counting_links(spark, slice_sets):
    rows = list(enumerate(text for _, text in make_near_duplicate_corpus(6)))
    deduped_rows = drop_near_duplicates(
        table(spark, rows), slice_sets=slice_sets
    ).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {g[2] for g in brute_force_groups(rows, 5, 0.8)}
    )


def test_large_group_avoids_all_pairs_comparison(spark):
    sets = [(n, 50, 1, [*range(49), 100 + n]) for n in range(600)]
    sets = table(spark, sets, "set_id long, size long, copies long, tokens array<long>")
    links_df = spanning_links(sets, JaccardThreshold(4, 5), slice_sets=20)
    assert links_df.count() <= 3 * 600
    assert (
        resolve_components(links_df).groupBy("component").count().first()["count"]
        == 600
    )


def test_probing_similar_sets_looks_up_only_differing_tokens(monkeypatch):
    sets = [np.array([*range(100), 100 + n]) for n in range(30)]
    offsets = lengths_to_offsets(np.full(30, 101))
    tile = Tile(
        np.concatenate(sets), offsets, np.ones(30, bool), JaccardThreshold(4, 5)
    )
    queried_tokens, original_lookup = [], tile._held
    monkeypatch.setattr(
        tile,
        "_held",
        lambda tokens: queried_tokens.extend(tokens) or original_lookup(tokens),
    )
    for probe in range(30):
        assert tile.partners(probe, np.array([0]), np.ones(30, bool)).tolist() == list(
            range(probe)
        )
    assert len(queried_tokens) == 101 + 28 * 2
