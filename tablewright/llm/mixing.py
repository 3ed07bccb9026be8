"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Within each source, a running total of expected copy counts assigns every document an interval. The
intervals are shifted by a single random offset, and a document is emitted once per integer in its
interval, so its expected count is rounded either up or down. Sorting by size makes the rounding
errors cancel out: a source deviates from its target by less than the size of its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.llm.rows import ROW_HASH, row_hash, resample_rows
from tablewright.llm.staging import Scratch
from tablewright.llm.words import word_count
from tablewright.operators.joins import lookup
from tablewright.operators.ordering import add_row_numbers, running_total

Weights = Mapping[str | None, float] | Sequence[float]

# Expected copy counts are stored as fixed-point values with this scale so that sums are exact.
_FIXED_POINT_SCALE = 10**12


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from ``plan_mix``, preserving all columns."""
    return resample_rows(docs, plan_mix(docs, weights, total, max_repeats, seed))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total: float = 1.0,
    max_repeats: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to sample. Sizes are in words.

    A budget of ``total`` times the corpus size is allocated across sources by ``weights``: either a
    mapping, where missing sources default to 0, or a list assigned cyclically to the sources in
    code-point order. Each target is capped at ``max_repeats`` times the source size; the excess is
    redistributed to the other sources by weight, up to their own caps.

    Returns one row per input row: ``doc_id``, ``source``, ``size``, ``source_size``, the source's
    ``target``, ``copies`` and ``row_hash``. The plan is deterministic for the same rows and seed,
    regardless of partitioning. Null is treated as a separate source and sorts last. Null or empty
    texts have size 0 and are never sampled. Rows with duplicate or null ids are counted separately.
    Other columns only affect the tie-breaking hash, and an empty input produces an empty plan.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, total, max_repeats) < 0:
        raise ConfigError(
            "give at least one weight, and no negative weight, total or max_repeats"
        )
    doc_sizes = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"),
        row_hash(docs),
    )
    sampling_rate = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0)
    with Scratch(docs.sparkSession) as scratch:
        doc_sizes = scratch.stage(doc_sizes)
        targets = scratch.stage(
            _compute_target_sizes(
                _assign_source_weights(doc_sizes, weights), total, max_repeats
            )
        )
        expected_copies = lookup(
            doc_sizes, targets, "source", nulls_match=True
        ).withColumns(
            {
                "expected": (sampling_rate * _FIXED_POINT_SCALE).cast("decimal(27,0)"),
                "lot": F.xxhash64(F.lit(seed), ROW_HASH),
            }
        )
        cumulative = running_total(
            expected_copies, "expected", ("size", "lot"), "reach", within="source"
        )

    end = F.col("reach") + F.pmod(
        F.xxhash64(F.lit(seed), "source"), F.lit(_FIXED_POINT_SCALE)
    )
    copies = _fixed_point_to_int(end) - _fixed_point_to_int(end - F.col("expected"))
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        ROW_HASH,
    )


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    with_null_flag = sources.withColumn("is_null", F.isnull("source"))
    numbered = add_row_numbers(with_null_flag, ("is_null", "source"), "number")
    if isinstance(weights, Mapping):
        weight = F.when(F.lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(F.col("source").eqNullSafe(source), float(value))
        return numbered.withColumn("weight", weight.otherwise(0.0))
    weight_index = (F.col("number") - 1) % len(weights)
    return numbered.withColumn(
        "weight", F.lit([float(value) for value in weights])[weight_index]
    )


def _compute_target_sizes(
    sources: DataFrame, total: float, max_repeats: float
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        corpus_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(weight * words_per_weight, cap)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = (total * corpus_size - capped_size) / uncapped_weight
        prev_num_capped = num_capped


def _fixed_point_to_int(value: Column) -> Column:
    return F.call_function("div", value, F.lit(_FIXED_POINT_SCALE))
