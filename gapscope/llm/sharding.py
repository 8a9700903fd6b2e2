"""Sharding by fixed virtual slots.

Each record hashes to one of a few thousand slots, and a small versioned map assigns each slot to a
shard. Only per-slot byte totals are aggregated and collected, regardless of corpus size.
Rebalancing updates a few map entries, so records in all other slots keep their shard.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.functions.frames import create_literal_df
from gapscope.llm.columns import sanitize_text
from gapscope.operators.numbering import add_distributed_row_number
from gapscope.sources.filesystem import TASK_COMMIT_OPTIONS, join_path, list_folder

NUM_SLOTS = 4096

_MAP_SCHEMA = "virtual_slot int, shard int, spread boolean"


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    Records are hashed to slots by text, so identical texts share a shard. The exception is the
    ``spread`` slots: hot slots too large for one shard, whose records are salted with their id.
    """

    version: int
    shards: tuple[int, ...]
    spread: frozenset[int] = frozenset()


def balance_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    n_slots: int = NUM_SLOTS,
    tolerance: float = 0.01,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SlotMap:
    """Return a slot map that balances ``docs`` across ``n_shards`` shards by size in bytes.

    The first call writes version 1 to ``folder``. Later calls, with different data or a different
    shard count, rebalance the latest version until shard sizes differ by at most ``tolerance``
    times their mean or no move improves the balance, then write a new version if anything changed.
    ``n_slots`` is fixed by the first call.
    """
    spark = docs.sparkSession
    current = read_slot_map(spark, folder)
    n_slots, salted_slots = (
        (len(current.shards), current.spread) if current else (n_slots, frozenset())
    )
    if not 0 < n_shards <= n_slots:
        raise ValueError(f"The number of shards must be from 1 to {n_slots}")

    def collect_slot_loads() -> list[int]:
        slot_totals = docs.groupBy(
            _compute_slot(doc_id, text, n_slots, salted_slots)
        ).agg(F.sum(_record_size(text)))
        bytes_by_slot = dict(slot_totals.take(n_slots))
        return [bytes_by_slot.get(slot, 0) for slot in range(n_slots)]

    loads = collect_slot_loads()
    target_load = sum(loads) / n_shards
    if (
        hot_slots := {slot for slot, load in enumerate(loads) if load > target_load}
        - salted_slots
    ):
        salted_slots |= hot_slots
        loads = collect_slot_loads()

    assignments = _place_unassigned_slots(
        current.shards if current else [None] * n_slots, loads, n_shards
    )
    shards = _rebalance_slots(assignments, loads, n_shards, tolerance * target_load)
    if current and (shards, salted_slots) == (current.shards, current.spread):
        return current
    updated = SlotMap(current.version + 1 if current else 1, shards, salted_slots)
    entries = [(slot, shard, slot in salted_slots) for slot, shard in enumerate(shards)]
    # Append mode lets a retry complete a version left unfinished by a failed run.
    writer = (
        create_literal_df(spark, entries, _MAP_SCHEMA).coalesce(1).write.mode("append")
    )
    writer.options(**TASK_COMMIT_OPTIONS).parquet(
        join_path(folder, f"version={updated.version}")
    )
    return updated


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a slot map version. By default, return the latest, or ``None`` if none exists yet."""
    if version is None:
        versions = [
            int(name.removeprefix("version="))
            for name in list_folder(spark, folder)
            if name.startswith("version=")
            and any(
                part.startswith("part-")
                for part in list_folder(spark, join_path(folder, name))
            )
        ]
        if not versions:
            return None
        version = max(versions)
    map_df = spark.read.schema(_MAP_SCHEMA).parquet(
        join_path(folder, f"version={version}")
    )
    entries = sorted(map_df.collect())
    salted_slots = frozenset(entry.virtual_slot for entry in entries if entry.spread)
    return SlotMap(version, tuple(entry.shard for entry in entries), salted_slots)


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 bytes plus a separator), ``virtual_slot`` and ``shard``.

    Requires no shuffle. A null text has size 1, a null id is hashed like any other value, and rows
    with the same id and text always share a shard. Empty input produces empty output, and existing
    columns with the same names as the output columns are replaced.
    """
    slot = _compute_slot(doc_id, text, len(slot_map.shards), slot_map.spread)
    shard_lookup = F.from_json(F.lit(str(list(slot_map.shards))), "array<int>")
    with_slots = docs.withColumns({"size": _record_size(text), "virtual_slot": slot})
    return with_slots.withColumn("shard", shard_lookup[F.col("virtual_slot")])


def shard_index(
    docs: DataFrame, slot_map: SlotMap, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one index row per record, with a contiguous, zero-based ``position`` in its shard.

    Rows are ordered by slot, id (nulls first) and checksum; duplicate rows get consecutive
    positions. Row numbering within a shard is distributed across tasks.
    """
    records = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    entries = assign_shards(records, slot_map).select(
        "doc_id", "size", F.crc32("text").alias("text_crc32"), "shard", "virtual_slot"
    )
    sort_cols = [
        F.col(name) for name in ("virtual_slot", "doc_id", "text_crc32", "size")
    ]
    numbered = add_distributed_row_number(entries, ["shard"], sort_cols, "position")
    return numbered.withColumn("position", F.col("position") - 1)


def write_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
) -> None:
    """Write Parquet to a new folder, partitioned by ``shard``, with each file sorted by slot."""
    sharded = assign_shards(docs, slot_map, doc_id, text).hint("rebalance", "shard")
    sorted_docs = sharded.sortWithinPartitions("shard", "virtual_slot", doc_id)
    sorted_docs.write.partitionBy("shard").parquet(path)


def _record_size(text: str) -> Column:
    return F.octet_length(sanitize_text(text)).cast("long") + 1


def _compute_slot(
    doc_id: str, text: str, n_slots: int, salted_slots: frozenset[int]
) -> Column:
    text_hash = F.xxhash64(sanitize_text(text))
    base_slot = F.pmod(text_hash, n_slots)
    rehashed_slot = F.pmod(F.xxhash64(text_hash, doc_id), n_slots)
    return (
        F.when(base_slot.isin(sorted(salted_slots)), rehashed_slot)
        .otherwise(base_slot)
        .cast("int")
    )


def _place_unassigned_slots(
    shards: Sequence[int | None], loads: list[int], n_shards: int
) -> list[int]:
    """Assign each slot without a valid shard to the least loaded shard, largest slot first.

    Empty slots are assigned round-robin so that future records are distributed evenly.
    """
    assignments = list(shards)
    shard_loads = [0] * n_shards
    unassigned = []
    for slot, shard in enumerate(shards):
        if shard is not None and shard < n_shards:
            shard_loads[shard] += loads[slot]
        elif loads[slot]:
            unassigned.append(slot)
        else:
            assignments[slot] = slot % n_shards
    shard_heap = sorted(zip(shard_loads, range(n_shards), strict=True))
    for slot in sorted(unassigned, key=lambda slot: -loads[slot]):
        shard_load, assignments[slot] = shard_heap[0]
        heapq.heapreplace(shard_heap, (shard_load + loads[slot], assignments[slot]))
    return assignments


def _rebalance_slots(
    shards: list[int], loads: list[int], n_shards: int, max_gap: float
) -> tuple[int, ...]:
    """Move slots to the least loaded shard from the most loaded one that can narrow the gap."""
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    for load, slot in sorted((load, slot) for slot, load in enumerate(loads) if load):
        shard_slots[shards[slot]].append((load, slot))
    shard_loads = [sum(load for load, _ in slots) for slots in shard_slots]
    while True:
        target = shard_loads.index(min(shard_loads))
        gaps = [shard_load - shard_loads[target] for shard_load in shard_loads]
        candidates = [
            i
            for i in range(n_shards)
            if gaps[i] > max_gap and gaps[i] > shard_slots[i][0][0]
        ]
        if not candidates:
            return tuple(shards)
        source = max(candidates, key=gaps.__getitem__)
        best_fit_index = bisect_left(shard_slots[source], (gaps[source] // 2 + 1,)) - 1
        load, slot = shard_slots[source].pop(max(best_fit_index, 0))
        insort(shard_slots[target], (load, slot))
        shards[slot] = target
        shard_loads[source] -= load
        shard_loads[target] += load
