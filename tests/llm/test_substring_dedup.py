import random

import pytest

from gapscope.llm.substring_dedup import (
    _pack_super_kmers,
    _find_shared_super_kmers,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    sort_rows,
    generate_words,
    table,
    split_words,
)


def brute_force_dedup(rows, size):
    def make_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_id_by_window.update(dict.fromkeys(make_windows(text), doc_id))
    for doc_id, text in rows:
        removed_positions = set()
        for i, window in enumerate(make_windows(text)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removed_positions.update(range(i, i + size))
        kept_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, len(split_words(text)), len(removed_positions), " ".join(
            kept_words
        )


def run_dedup(spark, rows, **options):
    result_df = remove_repeated_passages(table(spark, rows), **options)
    return sort_rows(
        result_df.select("doc_id", "n_words", "n_removed", "kept_text").collect()
    )


def test_removes_fifty_shared_words_but_keeps_forty_nine(spark):
    passage = [f"w{n}" for n in range(50)]
    rows = [
        (1, " ".join(passage + passage)),
        (2, "start\n" + "\t ".join(passage) + " end"),
        (3, " ".join(["other", *passage[:49], "end"])),
    ]
    result = remove_repeated_passages(table(spark, rows)).orderBy("doc_id").collect()
    assert [row.n_removed for row in result] == [0, 50, 0]
    assert (result[1].kept_text, result[1].removed_spans) == ("start end", [(1, 51)])


@pytest.mark.parametrize(("size", "bucket_rows"), [(50, 512), (50, 3), (6, 2), (1, 40)])
def test_matches_brute_force_with_and_without_salting(spark, size, bucket_rows):
    rng = random.Random(size)
    passages = [generate_words(rng, length) for length in (49, 50, 51, 120, 400)]
    texts = [*EDGE_CASE_TEXTS, "a " * 300, "b " + "a " * 70, "a b " * 90, "b a " * 40]
    for _ in range(150):
        shared = apply_random_edits(rng, rng.choice(passages), rng.choice([0, 0, 2]))
        words = (
            generate_words(rng, rng.randrange(60), 3)
            + shared * rng.choice([1, 2])
            + generate_words(rng, 30)
        )
        texts.append(" ".join(words))
    rows = [(rng.choice([None, *range(-5, 100)]), text) for text in texts]
    rows += rows[::9]
    actual = run_dedup(spark, rows, window_words=size, bucket_rows=bucket_rows)
    assert actual == sort_rows(brute_force_dedup(rows, size))


def test_salted_bucket_is_deduplicated_across_tasks(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    passage = generate_words(rng, 70)
    rows = [
        (n, " ".join(generate_words(rng, 9) + passage * 2 + generate_words(rng, 9)))
        for n in range(40)
    ]
    assert run_dedup(spark, rows, bucket_rows=2) == sort_rows(
        brute_force_dedup(rows, 50)
    )


def test_duplicate_rows_drop_only_passages_shared_with_a_lower_id(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    words = generate_words(random.Random(5), 200)
    rows = [
        (1, " ".join(words[:60])),
        *[(2, " ".join(words))] * 90,
        (3, " ".join(words[100:])),
    ]
    assert run_dedup(spark, rows, bucket_rows=4) == sort_rows(
        brute_force_dedup(rows, 50)
    )


def test_duplicate_rows_are_salted_across_buckets(spark):
    text = " ".join(generate_words(random.Random(6), 50))
    schema = "doc struct<doc_id: long, version: long>, text string"
    texts_df = table(
        spark, [({"doc_id": 1, "version": 0}, text)] * 800, schema, partitions=8
    )
    packed_df = _pack_super_kmers(
        texts_df, _find_shared_super_kmers(texts_df, 50), bucket_rows=4
    )
    bucket_sizes = [
        row["count"] for row in packed_df.groupBy("bucket").count().collect()
    ]
    assert sum(bucket_sizes) == 800
    assert max(bucket_sizes) < 400


def test_very_long_text_is_not_truncated(spark):
    words = generate_words(random.Random(4), 400_000)
    rows = [(1, " ".join(words[-60:])), (2, " ".join(words))]
    assert run_dedup(spark, rows)[1] == (2, 400_000, 60, " ".join(words[:-60]))
