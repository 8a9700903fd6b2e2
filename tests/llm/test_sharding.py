import random
import zlib
from collections import Counter, defaultdict

import pytest

from gapscope.llm.sharding import (
    assign_shards,
    balance_shards,
    read_slot_map,
    shard_index,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, sort_rows, generate_words, table


def records(n=4000):
    rng = random.Random(10)
    return [
        (doc_id, " ".join(generate_words(rng, rng.choice([5, 20, 200]))))
        for doc_id in range(n)
    ]


def compute_shard_imbalance(rows, n_shards):
    sizes = Counter()
    for row in rows:
        sizes[row.shard] += row.size
    assert sorted(sizes) == list(range(n_shards))
    return (max(sizes.values()) - min(sizes.values())) * n_shards / sizes.total()


def test_shards_are_balanced_with_contiguous_positions(spark, tmp_path):
    rows = records() + [(None, text) for text in EDGE_CASE_TEXTS]
    rows += [(-1, "copy"), (-1, "copy"), (-2, "copy")]
    docs_df = table(spark, rows)
    index_rows = shard_index(
        docs_df, balance_shards(docs_df, str(tmp_path), 16)
    ).collect()

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in encoded_rows]
    assert sort_rows(row[:3] for row in index_rows) == sort_rows(expected)
    assert compute_shard_imbalance(index_rows, 16) < 0.01
    positions_by_shard = defaultdict(list)
    for row in index_rows:
        positions_by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert len({row.shard for row in index_rows if row.doc_id in (-1, -2)}) == 1


def test_heavily_duplicated_text_is_spread_across_shards(spark, tmp_path):
    docs_df = table(spark, records() + [(-n, "copy " * 70) for n in range(1, 2000)])
    slot_map = balance_shards(docs_df, str(tmp_path), 16)
    assert len(slot_map.spread) == 1
    assert (
        compute_shard_imbalance(assign_shards(docs_df, slot_map).collect(), 16) < 0.01
    )
    assert read_slot_map(spark, str(tmp_path)) == slot_map


def test_rebalancing_stores_new_version_and_minimizes_data_movement(spark, tmp_path):
    docs_df = table(spark, records())
    map_dir = str(tmp_path)
    initial = balance_shards(docs_df, map_dir, 8)
    assert balance_shards(docs_df, map_dir, 8) == initial
    scaled_up = balance_shards(docs_df, map_dir, 9)
    scaled_down = balance_shards(docs_df, map_dir, 4)
    assert (initial.version, scaled_up.version, scaled_down.version) == (1, 2, 3)
    assert (read_slot_map(spark, map_dir, 1), read_slot_map(spark, map_dir)) == (
        initial,
        scaled_down,
    )

    before, after = (
        assign_shards(docs_df, m).orderBy("doc_id").collect()
        for m in (initial, scaled_up)
    )
    moved_bytes = sum(
        old.size
        for old, new in zip(before, after, strict=True)
        if old.shard != new.shard
    )
    assert moved_bytes / sum(row.size for row in before) == pytest.approx(
        1 / 9, abs=0.01
    )
    assert compute_shard_imbalance(after, 9) <= 0.01
    assert (
        compute_shard_imbalance(assign_shards(docs_df, scaled_down).collect(), 4)
        <= 0.01
    )


def test_written_shards_contain_all_records(spark, tmp_path):
    docs_df = table(spark, records(300))
    slot_map = balance_shards(docs_df, str(tmp_path / "maps"), 3)
    write_shards(docs_df, slot_map, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(stored_df.collect()) == sort_rows(
        assign_shards(docs_df, slot_map).collect()
    )
