"""Mix sources to target weights by systematic sampling, using only DataFrame functions.

Within a source, a cumulative sum gives each document an interval as long as its expected number of copies. The
intervals are shifted by one random offset, and a document is emitted once for every integer in its interval. A
document with 1.3 expected copies therefore always appears once or twice. Documents are sorted by size, which keeps
a source's word count within one document of its target; independent sampling would deviate far more.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.corpus import replicate_documents, row_key
from shelfmark.operators.joins import lookup_join
from shelfmark.operators.ordering import running_total
from shelfmark.sources.staging import checkpoint

Weights = Mapping[str | None, float] | Sequence[float]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Fixed-point scale for expected copy counts, so sums are exact in any order.
_PARTS = 10**12


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Compute how many times to sample each row of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` maps sources to weights, and missing sources get weight 0. A sequence is instead cycled over the
    sources in code point order. ``budget`` times the corpus word count is allocated to the sources by weight.
    Each target is capped at ``max_epochs`` times its source's word count; the excess is redistributed to the rest.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``, ``taken`` (words
    across all copies) and ``row_key``. The result depends on the rows and the seed, not on partitioning.

    A null source is a separate source that sorts last. A null text has no words, and a source without words
    yields no copies. Ties in size are broken by a hash. Duplicate rows and null ids get no special treatment.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "give at least one weight; weights, budget and max_epochs cannot be negative"
        )

    # Wrap the source in a struct to get a null-safe join key.
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    doc_sizes = checkpoint(
        docs.select(
            row_key("source").alias("row_key"),
            source_key.alias("origin"),
            word_count("text").alias("size"),
        )
    )
    sources = checkpoint(
        _with_source_weights(
            doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
        )
    )
    intervals = lookup_join(
        doc_sizes,
        _with_targets(sources, budget, max_epochs),
        ["origin"],
        spread_by=["row_key"],
    ).select(
        "*",
        F.struct(
            "size", F.xxhash64(F.lit(seed), "row_key").alias("draw"), "row_key"
        ).alias("place"),
        F.expr(
            f"CAST(coalesce(try_divide(target, source_size), 0) * {_PARTS} AS decimal(28, 0)) AS expected"
        ),
    )
    interval_end = F.col("covered") + F.pmod(
        F.xxhash64(F.lit(seed), "origin"), F.lit(_PARTS)
    )
    return (
        running_total(intervals, ["origin"], "place", "expected", "covered")
        .withColumn("reach", interval_end)
        .withColumn(
            "copies", F.expr(f"reach div {_PARTS} - (reach - expected) div {_PARTS}")
        )
        .selectExpr(
            "row_key.id AS doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
            "row_key",
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 42,
) -> DataFrame:
    """Replicate each row of ``docs`` as many times as ``plan_mix`` samples it. Copies keep their ``doc_id``."""
    plan = plan_mix(docs, weights, budget, max_epochs, seed)
    return replicate_documents(docs, row_key("source"), plan, F.sum("copies"))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source = F.col("origin.source")
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    with_sort_key = sources.withColumns(
        {"place": F.expr("struct(origin.source IS NULL, origin)"), "one": F.lit(1)}
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
        "weight"
    )
    return running_total(with_sort_key, ["one"], "place", "one", "number").select(
        *sources.columns, weight
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources exhaust the budget."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        remaining_words = F.sum("source_size") * float(budget) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (next_scale,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return sources.select(
                "origin", "source_size", F.least(cap, weight * scale).alias("target")
            )
        scale = next_scale
