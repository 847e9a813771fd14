"""Resample a corpus's sources to target weights using systematic sampling.

Within a source, the cumulative sum of expected copies, shifted by one random offset, assigns each
document an interval. The document is emitted once for every integer its interval crosses, which
rounds its expected copy count up or down without bias. Documents are sorted by size, so a source
deviates from its target by less than the size of its largest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    md5,
    pmod,
    regexp_count,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from rollbook.functions.columns import named
from rollbook.llm.batches import unique_column_name
from rollbook.operators.joins import lookup_join
from rollbook.operators.sequences import order_within_groups, order_in_slices
from rollbook.sources.folders import scratch_space, stage

# Fixed-point scale for expected copy counts, so that their sums do not depend on partitioning.
_PARTS_PER_COPY = 10**12


@dataclass(frozen=True)
class Mixture:
    """Configuration of the target source mix. Sizes are in words.

    ``weights`` maps sources to weights, defaulting to 0. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, nulls last. The total target size is
    ``volume`` times the corpus size. No source is oversampled by more than a factor of
    ``max_repeats``; any shortfall is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def _with_weights(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    weights = mixture.weights
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup_join(
            sources_df, weights_df, ["source"], "left", ["source"]
        ).fillna({"weight": 0.0})
    numbered_df = order_within_groups(sources_df, ["source"]).row_number("place").rows()
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", lit(list(map(float, weights)))[weight_index]
    ).drop("place")


def _with_targets(sources_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Allocate target sizes by weight, redistributing until no further source reaches its cap."""
    weight = col("weight")
    cap = col("source_size") * float(mixture.max_repeats)
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        num_capped, total_size, capped_size, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources_df.select(
                "source", "source_size", least(allocation, cap).alias("target")
            )
        allocation = (
            weight * (mixture.volume * total_size - capped_size) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sample_copy_counts(units_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``key``, ``source``, ``words``."""
    sizes_df = units_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets_df = _with_targets(stage(_with_weights(sizes_df, mixture)), mixture)
    sampling_rate = when(
        col("words") > 0, col("target") / col("source_size")
    ).otherwise(0)
    expected_df = lookup_join(
        units_df, targets_df, ["source"], nullable=["source"]
    ).withColumn("expected", (sampling_rate * _PARTS_PER_COPY).cast("decimal(18,0)"))
    intervals = order_in_slices(expected_df, ["words", "key"], ["source"]).row_number(
        "first", "expected"
    )
    offset = pmod(xxhash64(lit(mixture.seed), "source"), lit(_PARTS_PER_COPY))
    start = col("first") - 1 + offset

    def to_whole_copies(scaled_count: Column) -> Column:
        return call_function("div", scaled_count, lit(_PARTS_PER_COPY))

    num_copies = to_whole_copies(start + col("expected")) - to_whole_copies(start)
    return intervals.rows().withColumn("copies", num_copies)


def _with_plan(
    docs: DataFrame, mixture: Mixture, plan_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add the sampling plan as a struct named ``plan_column``.

    Sampling uses only keys and sizes, so the texts are shuffled just once.
    """
    doc_id, source, text = map(named, columns)
    key_fields = struct(
        doc_id.alias("id"), source.alias("source"), xxhash64(text).alias("text")
    )
    row_key = unhex(md5(to_json(key_fields)))
    key_column = unique_column_name(docs, "key")
    sizes_df = docs.select(row_key, source, word_count(text)).toDF(
        "key", "source", "size"
    )
    with scratch_space(docs.sparkSession) as persist_result:
        units_df = stage(
            sizes_df.groupBy("key", "source", "size").agg(F.sum("size").alias("words"))
        )
        plan = struct("size", "source_size", "target", "copies")
        plan_df = persist_result(
            _sample_copy_counts(units_df, mixture).select(
                col("key").alias(key_column), plan.alias(plan_column)
            )
        )
    return (
        docs.withColumn(key_column, row_key)
        .join(plan_df, key_column, "left")
        .drop(key_column)
    )


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    Existing columns with these names are replaced. Null sources and ids are treated as ordinary
    values. A text that is null or has no words gets zero copies. Rows with the same id, source and
    text all count towards the source size and are sampled as one unit. Ties in size are broken by a
    hash, so results are deterministic regardless of partitioning. Empty input gives empty output.
    """
    plan_column = unique_column_name(docs, "plan")
    planned_df = _with_plan(
        docs, mixture, plan_column, (id_column, source_column, text_column)
    )
    field_names = planned_df.schema[plan_column].dataType.names
    return planned_df.withColumns(
        {name: col(plan_column)[name] for name in field_names}
    ).drop(plan_column)


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each row, unchanged, according to its copy count from :func:`plan_mix`."""
    plan_column = unique_column_name(docs, "plan")
    planned_df = _with_plan(
        docs, mixture, plan_column, (id_column, source_column, text_column)
    )
    repeats = array_repeat(lit(True), col(plan_column)["copies"].cast("int"))
    return planned_df.withColumn(plan_column, explode(repeats)).drop(plan_column)
