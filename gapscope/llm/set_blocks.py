"""Blocking and tiling for the Jaccard similarity self-join of token sets.

Sets are indexed by prefix token and size band. Posting lists with the same smallest member, their
leader, are merged into one block, so a cluster of near duplicates lands in a few blocks rather than
one per token. A block too large for a task is split into slices, and a tile is a pair of slices. A
pair of sets belongs to the posting list of its first common token, so exactly one tile counts it.

All functions take materialized ``sets`` with ``set_id``, ``size``, ``copies`` and sorted
``tokens``. The join returns one row per matched set and tile, with a ``root`` that the set is
connected to and its number of ``links`` (matching rows) in that tile.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import is_true
from gapscope.llm import arrays
from gapscope.llm.set_join import JaccardThreshold, Tile
from gapscope.operators.components import connected_components
from gapscope.sources.scratch import materialize_to_parquet

_SLICE_TOKENS = 2**19


def all_links(
    sets: DataFrame, threshold: JaccardThreshold, slice_sets: int
) -> DataFrame:
    """Join every tile. Summing ``links`` per set gives its total number of matching rows."""
    return _answers(
        _assign_tiles(_build_blocks(sets, threshold), slice_sets), sets, threshold
    )


def spanning_links(
    sets: DataFrame, threshold: JaccardThreshold, slice_sets: int
) -> DataFrame:
    """Return links with the same connected components as ``all_links``, using fewer comparisons.

    The first pass compares each slice only with itself and its neighbours, which connects most of a
    large cluster of near duplicates. The second pass compares the block's remaining members with
    each other and with that cluster, skipping pairs within the cluster.
    """
    blocks = _build_blocks(sets, threshold)
    links = _answers(
        _assign_tiles(blocks, slice_sets, neighbours_only=True), sets, threshold
    )
    slice_counts = blocks.groupBy("leader").agg(
        _count_slices(F.lit(True), slice_sets).alias("slices")
    )
    large_blocks = materialize_to_parquet(
        slice_counts.filter("slices > 2").select("leader"), "large-blocks"
    )
    if large_blocks.isEmpty():
        return links

    members = blocks.join(large_blocks, "leader").join(
        resolve_components(links), "set_id", "left"
    )
    members = materialize_to_parquet(members, "large-block-members")
    component_sizes = (
        members.filter(F.isnotnull("component")).groupBy("leader", "component").count()
    )
    largest_components = component_sizes.groupBy("leader").agg(
        F.max_by("component", "count").alias("core")
    )
    flagged = members.join(
        materialize_to_parquet(largest_components, "cores"), "leader", "left"
    )
    flagged = flagged.withColumn(
        "settled", is_true(F.col("component") == F.col("core"))
    )
    return links.union(_answers(_assign_tiles(flagged, slice_sets), sets, threshold))


def resolve_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``set_id`` that has a link."""
    edges = links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    return connected_components(edges).toDF("set_id", "component")


def _build_blocks(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return the sets in each ``leader``'s block, with the prefix ``positions`` that map to it."""
    numerator, denominator = threshold
    size = F.col("size")

    def size_band(set_size: Column) -> Column:
        """Bucket sizes so that matching sets fall in the same band or in adjacent bands."""
        return F.floor(F.log(set_size) / (math.log(denominator / numerator) + 1e-9))

    def position_filter(other_size: Column) -> Column:
        return (size - F.col("position")) * (numerator + denominator) >= numerator * (
            size + other_size
        )

    min_size = F.floor((numerator * size + denominator - 1) / denominator)
    prefix = F.posexplode(
        F.slice("tokens", F.lit(1), (size - min_size + 1).cast("int"))
    )
    postings = sets.select("set_id", "size", prefix.alias("position", "token"))
    sort_key = F.struct("size", "set_id")
    index = postings.filter(position_filter(size)).groupBy(
        "token", size_band(size).alias("band")
    )
    leaders = materialize_to_parquet(
        index.agg(F.min(sort_key).alias("leader")), "leaders"
    )

    bands = F.explode(F.array_distinct(F.array(size_band(size), size_band(min_size))))
    candidates = postings.withColumn("band", bands).join(leaders, ["token", "band"])
    members = materialize_to_parquet(
        candidates.filter(
            (sort_key > F.col("leader")) & position_filter(F.col("leader.size"))
        )
        .groupBy("leader", "set_id", "size")
        .agg(F.collect_set("position").alias("positions")),
        "blocks",
    )
    leader_rows = members.select("leader").distinct().select("leader", "leader.*")
    return members.unionByName(leader_rows, allowMissingColumns=True).withColumns(
        {
            "leader": F.col("leader.set_id"),
            "indexed": size_band(size) == size_band(F.col("leader.size")),
            "settled": F.lit(False),
        }
    )


def _count_slices(condition: Column, slice_sets: int) -> Column:
    """Return an aggregate for the number of slices needed by the sets matching ``condition``."""
    n_tokens = F.sum(F.when(condition, F.col("size")))
    return F.ceil(
        F.greatest(F.count_if(condition) / slice_sets, n_tokens / _SLICE_TOKENS)
    )


def _assign_tiles(
    blocks: DataFrame, slice_sets: int, neighbours_only: bool = False
) -> DataFrame:
    """Replicate each set to every ``tile`` of its slice, skipping pairs of ``settled`` slices."""
    settled = F.col("settled")
    n_open = F.col("n_open")
    n_slices = F.col("n_open") + F.col("n_settled")
    slice_counts = blocks.groupBy("leader").agg(
        _count_slices(~settled, slice_sets).alias("n_open"),
        _count_slices(settled, slice_sets).alias("n_settled"),
    )
    id_hash = F.xxhash64("set_id")
    slice_id = F.when(settled, n_open + F.pmod(id_hash, "n_settled")).otherwise(
        F.pmod(id_hash, n_open)
    )
    first = F.lit(0)
    last = F.when(settled, n_open).otherwise(n_slices) - 1
    if neighbours_only:
        first = F.greatest(first, slice_id - 1)
        last = F.least(last, slice_id + 1)
    sliced = blocks.join(
        materialize_to_parquet(slice_counts.filter(n_open > 0), "slices"), "leader"
    )
    paired = sliced.withColumn("other", F.explode(F.sequence(first, last)))
    # Tile keys are unique within a block; the leader resolves key collisions between blocks.
    pair_id = F.least(slice_id, "other") * n_slices + F.greatest(slice_id, "other")
    return paired.select(
        F.xxhash64("leader").bitwiseXOR(pair_id).alias("tile"),
        F.signum(slice_id - F.col("other")).cast("byte").alias("side"),
        *("leader", "set_id", "indexed", "positions"),
    )


def _answers(
    tiles: DataFrame, sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    tile_sets = tiles.join(sets.dropDuplicates(["set_id"]), "set_id").repartition(
        "tile"
    )
    sorted_sets = tile_sets.sortWithinPartitions("tile", "leader", "size", "set_id")
    join_fn = partial(_join_tiles, threshold)
    return materialize_to_parquet(
        sorted_sets.mapInArrow(join_fn, "set_id long, root long, links long"), "links"
    )


def _join_tiles(
    threshold: JaccardThreshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Join each tile and yield the root and matching row count of every set with a match."""
    for batch in arrays.iter_group_aligned_slices(batches, "tile"):
        tokens, offsets = arrays.flatten_lists(batch["tokens"])
        positions, position_offsets = arrays.flatten_lists(batch["positions"])
        tokens = tokens.to_numpy()
        positions = np.split(positions.to_numpy(), position_offsets[1:-1])
        set_ids, copies, sides, indexed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("set_id", "copies", "side", "indexed")
        )
        roots = set_ids.copy()
        link_counts = np.zeros(len(batch), np.int64)
        starts = np.flatnonzero(
            arrays.run_start_mask(batch["tile"].to_numpy(), batch["leader"].to_numpy())
        )
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            rows = slice(start, end)
            tile_offsets = offsets[start : end + 1]
            tile = Tile(
                tokens[tile_offsets[0] : tile_offsets[-1]],
                tile_offsets - tile_offsets[0],
                indexed[rows],
                threshold,
            )
            roots[rows], link_counts[rows] = _answer(
                tile, positions[rows], set_ids[rows], copies[rows], sides[rows]
            )
        yield pa.record_batch(
            {"set_id": set_ids, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _answer(
    tile: Tile,
    positions: list[np.ndarray],
    set_ids: np.ndarray,
    copies: np.ndarray,
    sides: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's smallest connected id in the tile and its number of matching rows.

    ``sides`` is -1 or 1 in a two-slice tile, where only cross-slice pairs are compared, and 0 in a
    single-slice tile.
    """
    sorted_ids, labels = np.unique(set_ids, return_inverse=True)
    link_counts = np.zeros(len(set_ids), np.int64)
    for probe, probe_positions in enumerate(positions):
        if len(probe_positions) and len(
            matches := tile.partners(probe, probe_positions, sides == -sides[probe])
        ):
            link_counts[probe] += copies[matches].sum()
            link_counts[matches] += copies[probe]
            merge_mask = np.zeros(len(labels), bool)
            merge_mask[labels[matches]] = merge_mask[labels[probe]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
    return sorted_ids[labels], link_counts
