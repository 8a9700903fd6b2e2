"""Mixes a corpus to target token shares by iterative proportional fitting (raking).

Tokens are summed per cell, a combination of source, language, topic or whatever the targets name.
Each cell has a sampling rate, and the rates are scaled to meet one dimension's targets after the
other until all hold at once (Deming and Stephan, 1940). Documents are then drawn at these rates.

Everything is built-in functions. Counts are reduced on the map side, and the cells that occur are
raked as rows, so there may be any number of them. Documents are shuffled only if the cells are too
many to broadcast back.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscope.functions.frames import broadcast_if_small, alias_columns, coalesce_zero
from gapscope.llm.columns import unique_column_name, join_lookup, deterministic_rand
from gapscope.sources.scratch import materialize_to_parquet, written_for_now

MAX_ITERATIONS = 500

_TOLERANCE = 1e-9
_MAX_RATE = 1e30


@dataclass(frozen=True)
class FixedWeights:
    """Stated weights of a column's values, and one weight for all other values together."""

    weights: Mapping[str | None, float]
    others: float = 0.0


@dataclass(frozen=True)
class TemperatureWeights:
    """Weights that are a power of each value's tokens: 1 keeps the mix and 0 makes it even."""

    exponent: float


# Flatten sources most, so that none dominates, then languages, and topics only a little.
BALANCED_TARGETS = {
    "topic": TemperatureWeights(0.9),
    "lang": TemperatureWeights(0.7),
    "source": TemperatureWeights(0.5),
}


@dataclass(frozen=True)
class _Dimension:
    """A cell's ``level`` in one column, and a table of the ``share`` wanted for each level."""

    level: Column
    shares: DataFrame
    n_levels: int

    def attach(self, cells: DataFrame, per_level: DataFrame, name: str) -> DataFrame:
        """Give each cell the column ``name`` of its level's row."""
        found = join_lookup(
            cells, self.level, broadcast_if_small(per_level, self.n_levels), name
        )
        return found.withColumn(name, F.col(name)[name])


def plan_mixture(
    docs: DataFrame,
    targets: Mapping[str, FixedWeights | TemperatureWeights],
    token_fraction: float = 0.5,
    max_epochs: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    tokens: str = "n_tokens",
) -> DataFrame:
    """Add each document's calibrated ``probability``, and the ``copies`` of it that are drawn.

    The draw holds ``token_fraction`` of all tokens in expectation, shared out as ``targets`` say
    for each of their columns; ``<column>_target`` is the share wanted for the document's value.
    With ``max_epochs`` above 1, ``probability`` is an expected number of copies.

    A value without tokens gives up its weight to the others. One with too few is taken as far as
    ``max_epochs`` allows, and where targets conflict the last column prevails. Null is a value like
    any other, and a null or negative token count is 0. The draw depends on seed, id, token count
    and cell only, so it is the same on any cluster, and repeated rows are drawn alike. An empty
    table gives an empty one, and a column named like a result is replaced.
    """
    if token_fraction <= 0 or max_epochs <= 0 or not targets:
        raise ValueError(
            "Mixing needs a target, a positive token fraction and positive epochs"
        )
    n_tokens = F.greatest(F.col(tokens).cast("long"), F.lit(0))
    cell = F.array(*[F.col(column).cast("string") for column in targets])
    per_cell = docs.select(alias_columns(cell=cell, tokens=n_tokens)).groupBy("cell")
    cells = materialize_to_parquet(
        per_cell.agg(F.sum("tokens").alias("tokens")), "token-sums"
    )
    n_cells, total = cells.agg(F.count("*"), coalesce_zero(F.sum("tokens"))).first()

    dimensions = [
        _resolve_dimension(cells, F.col("cell")[place], column, target)
        for place, (column, target) in enumerate(targets.items())
    ]
    start = cells.withColumn("rate", F.lit(float(token_fraction)))
    rates = _rake_probabilities(
        start, dimensions, total * float(token_fraction), float(max_epochs)
    )

    rate = unique_column_name(docs, "rate")
    probability = F.col(rate)["probability"]
    copies = F.floor(
        probability + deterministic_rand(F.lit(seed), doc_id, n_tokens, cell)
    ).cast("int")
    shares = {
        f"{column}_target": F.col(rate)["shares"][n] for n, column in enumerate(targets)
    }
    rated = join_lookup(docs, cell, broadcast_if_small(rates, n_cells), rate)
    return rated.withColumns(
        {"probability": probability, "copies": copies, **shares}
    ).drop(rate)


def sample_mixture(planned: DataFrame) -> DataFrame:
    """Each row of ``plan_mixture`` as many times as it was drawn."""
    copy = unique_column_name(planned, "copy")
    return planned.withColumn(
        copy, F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).drop(copy)


def _resolve_dimension(
    cells: DataFrame,
    value: Column,
    column: str,
    target: FixedWeights | TemperatureWeights,
) -> _Dimension:
    """Resolve a target into shares.

    A level is a list of one value, so that null joins like any other. The values that ``Shares``
    does not list have the empty list as their common level.
    """
    if isinstance(target, FixedWeights):
        if min([*target.weights.values(), target.others]) < 0:
            raise ValueError(f"A weight of {column} is negative")
        stated = _lookup_weight(value, target.weights)
        level = F.when(stated.isNotNull(), F.array(value)).otherwise(F.array())
        weight = F.coalesce(F.max(stated), F.lit(float(target.others)))
    else:
        level = F.array(value)
        weight = F.pow(F.sum("tokens"), float(target.exponent))
    weight = coalesce_zero(F.when(F.sum("tokens") > 0, weight)).alias("weight")
    levels = materialize_to_parquet(
        cells.groupBy(level.alias("level")).agg(weight), "weights"
    )
    n_levels, largest = levels.agg(F.count("*"), F.max("weight")).first()
    relative = F.col("weight") / (largest or 1)
    share = relative / (levels.agg(_fixed_point_sum(relative)).first()[0] or 1)
    return _Dimension(level, levels.select("level", share.alias("share")), n_levels)


def _lookup_weight(value: Column, weights: Mapping[str | None, float]) -> Column:
    """A value's weight; null if it is not listed."""
    listed = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    by_name = F.map_from_arrays(
        F.lit(list(listed)).cast("array<string>"),
        F.lit(list(listed.values())).cast("array<double>"),
    )
    return F.when(value.isNull(), weights.get(None)).otherwise(
        F.try_element_at(by_name, value)
    )


def _rake_probabilities(
    cells: DataFrame, dimensions: list[_Dimension], budget: float, max_epochs: float
) -> DataFrame:
    """The ``probability`` of each ``cell``, and the ``shares`` wanted for its levels."""
    cells = cells.withColumn("shares", F.array().cast("array<double>"))
    for dimension in dimensions:
        cells = dimension.attach(cells, dimension.shares, "share")
        cells = cells.withColumn("shares", F.concat("shares", F.array("share"))).drop(
            "share"
        )
    probability = F.least("rate", F.lit(max_epochs))
    drawn = probability * F.col("tokens")

    def fit(cells: DataFrame, place: int, dimension: _Dimension) -> DataFrame:
        factor = F.try_divide(
            F.max(F.col("shares")[place]) * budget, _fixed_point_sum(drawn)
        )
        factors = cells.groupBy(dimension.level.alias("level")).agg(
            factor.alias("factor")
        )
        rate = F.least(F.col("rate") * coalesce_zero("factor"), F.lit(_MAX_RATE))
        return (
            dimension.attach(cells, factors, "factor")
            .withColumn("rate", rate)
            .drop("factor")
        )

    with ExitStack() as stored:
        for _ in range(MAX_ITERATIONS):
            cells = cells.withColumn("before", drawn)
            for place, dimension in enumerate(dimensions):
                # Storing each step keeps the plan short. The step before it is then let go.
                with stored.pop_all():
                    fitted = fit(cells, place, dimension)
                    cells = stored.enter_context(written_for_now(fitted, "cells"))
            if cells.filter(
                F.abs(drawn - F.col("before")) > _TOLERANCE * budget
            ).isEmpty():
                break
        return materialize_to_parquet(
            cells.select("cell", probability.alias("probability"), "shares"), "rates"
        )


def _fixed_point_sum(number: Column) -> Column:
    """A sum in fixed point, which unlike one of doubles does not depend on the order of rows."""
    return F.sum(number.cast("decimal(38, 18)")).cast("double")
