"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count. Its documents first get as many whole copies as fit in
the target. To fill the remainder, each document gets an inclusion probability proportional to its
*priority* and is ranked by the ratio of its random odds to its inclusion odds. The lowest-ranked
documents get one extra copy. The sample size is fixed in words, so a source misses its target by at
most half a document.

The cutoff rank is computed from histograms, so no source is fully sorted or collected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from holdfast.llm.corpus import stand_in, uniform
from holdfast.llm.words import word_count
from holdfast.operators.joins import broadcast_if_small, null_safe_join
from holdfast.sources.scratch import materialize, create_small_dataframe

Weights = Mapping[str | None, float] | Sequence[float]
"""Either a mapping from source to weight (unlisted sources get zero), or a sequence of weights
assigned round-robin to the sources in code point order, nulls last."""

# Each histogram pass splits the cutoff bin into this many bins. After two passes, a source with ten
# billion documents has about ten thousand ranks left to sort.
_NUM_BINS = 1024


def allocate_copies(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``copies`` in the mix from ``doc_id``, ``source`` and ``text``.

    The total, ``budget`` times the corpus word count, is split among the sources by weight. Each
    source is capped at ``max_copies`` times its own word count, and the excess is redistributed to
    the others. ``priority`` is an integer from 1 to 100, such as a quality score; out-of-range
    values are clipped and null is treated as 1. It defaults to the bit length of the document's
    word count, which slightly favours full articles over stubs.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``inclusion`` (the
    probability of an extra copy) and ``copies`` for every row. Null is treated as a regular source.
    Documents with no words get zero copies. Rows with the same id and size get the same random
    value, so duplicates are sampled or skipped together. Rows with a null id derive their random
    value from their text. Other columns are ignored.
    """
    metrics = materialize(documents.select(*_document_metric_columns(priority)))
    plan = _build_sampling_plan(metrics, weights, budget, max_copies, seed)
    return null_safe_join(metrics, plan, ["source", "priority"]).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        _copy_count_column(seed),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row, with all its columns, by its copy count from ``allocate_copies``.

    Copy counts are computed per row from a small sampling plan, which avoids shuffling the texts.
    """
    metric_cols = _document_metric_columns(priority)
    plan = _build_sampling_plan(
        materialize(documents.select(*metric_cols)), weights, budget, max_copies, seed
    )
    with_metrics = documents.select(*metric_cols, struct("*").alias("document"))
    with_plan = null_safe_join(with_metrics, plan, ["source", "priority"])
    explode_copies = explode(array_repeat(lit(0), _copy_count_column(seed)))
    return with_plan.select("document", explode_copies).select("document.*")


def _document_metric_columns(priority: Column | None) -> list[Column]:
    size = word_count(col("text"))
    raw_priority = length(F.bin(size)) if priority is None else priority
    clipped_priority = least(greatest(raw_priority, lit(1)), lit(100)).cast("int")
    id_cols = col("doc_id"), stand_in("doc_id", "text").alias("stand_in")
    return [
        *id_cols,
        col("source"),
        size.alias("size"),
        clipped_priority.alias("priority"),
    ]


def _build_sampling_plan(
    metrics: DataFrame, weights: Weights, budget: float, max_copies: int, seed: int
) -> DataFrame:
    """Compute ``whole_copies``, ``inclusion`` and the cutoff rank for each source and priority."""
    strata = metrics.groupBy("source", "priority").agg(F.sum("size").alias("words"))
    sources = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_size = col("source_size")
    sources = _assign_source_weights(sources, weights).withColumn(
        "budget", budget * F.sum(source_size).over(Window.partitionBy())
    )
    whole_copies = coalesce(floor(try_divide("target", source_size)), lit(0))
    targets = (
        _allocate_with_caps(
            sources,
            [],
            col("budget"),
            col("weight"),
            max_copies * source_size,
            "target",
        )
        .withColumn("whole_copies", whole_copies)
        .withColumn("remainder", col("target") - col("whole_copies") * source_size)
    )
    words = col("words")
    strata = null_safe_join(strata, targets, ["source"])
    strata = _allocate_with_caps(
        strata, ["source"], col("remainder"), col("priority") * words, words, "expected"
    )
    inclusion = coalesce(try_divide("expected", words), lit(0.0))
    strata = materialize(strata.withColumn("inclusion", inclusion))

    ranked = null_safe_join(
        metrics, broadcast_if_small(strata), ["source", "priority"]
    ).select("source", "size", "remainder", _rank(seed).alias("rank"))
    plan = null_safe_join(strata, _find_sample_cutoffs(ranked), ["source"], "left")
    return broadcast_if_small(materialize(plan))


def _assign_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(x)
        for x in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below zero.")
    if isinstance(weights, Mapping):
        rows = list(zip(weights, values))
        weights_df = create_small_dataframe(
            sources.sparkSession, rows, "source string, weight double"
        )
        return null_safe_join(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return sources.withColumn("weight", lit(values)[source_index % len(values)])


def _allocate_with_caps(
    df: DataFrame,
    group_cols: list[str],
    amount: Column,
    weight: Column,
    cap: Column,
    output_col: str,
) -> DataFrame:
    """Allocate an amount by weight among the rows of each group, subject to per-row caps.

    This is water-filling. Consider the rows in the order in which they reach their caps. For each
    row, assume that all earlier rows are capped and compute the amount left per unit of weight.
    This rate rises while rows really are capped and falls afterwards, so its maximum is the rate to
    which iterative redistribution would converge.
    """
    group_window = Window.partitionBy(*group_cols)
    running_window = group_window.orderBy(try_divide(cap, weight).desc_nulls_first())
    remaining = amount - (
        F.sum(cap).over(group_window) - F.sum(cap).over(running_window)
    )
    df = df.withColumn(
        output_col, try_divide(remaining, F.sum(weight).over(running_window))
    )
    rate = greatest(F.max(output_col).over(group_window), lit(0.0))
    return df.withColumn(output_col, least(cap.cast("double"), weight * rate))


def _rank(seed: int) -> Column:
    """Return q / (1 + q), a monotonic transform of q = random odds / inclusion odds."""
    random_value = uniform(seed, "doc_id", "size", "stand_in")
    inclusion = col("inclusion")
    numerator = random_value * (1 - inclusion)
    return numerator / (numerator + (1 - random_value) * inclusion)


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's cutoff (``last_rank``) and whether it is inclusive (``takes_last``)."""
    for num_bins in (_NUM_BINS, _NUM_BINS**2):
        binned = ranked.withColumn("bin", floor(col("rank") * num_bins))
        cutoff_bins = broadcast_if_small(
            materialize(_find_cutoff_bins(binned).drop("words"))
        )
        ranked = null_safe_join(
            binned.drop("remainder"), cutoff_bins, ["source", "bin"]
        )
    return _find_cutoff_bins(ranked.withColumn("bin", col("rank"))).select(
        "source",
        col("bin").alias("last_rank"),
        (2 * col("remainder") >= col("words")).alias("takes_last"),
    )


def _find_cutoff_bins(binned: DataFrame) -> DataFrame:
    """Find the bin that exhausts each source's remainder, and the remainder left at its start."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bin")
    ) - col("words")
    return (
        binned.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.max("remainder").alias("remainder"))
        .withColumn("remainder", col("remainder") - preceding_words)
        .where((col("remainder") > 0) & (col("remainder") <= col("words")))
    )


def _copy_count_column(seed: int) -> Column:
    rank, cutoff = _rank(seed), col("last_rank")
    is_sampled = (rank < cutoff) | ((rank == cutoff) & col("takes_last"))
    copies = col("whole_copies") + when(is_sampled, 1).otherwise(0)
    return when(col("size") > 0, copies).otherwise(0).cast("int").alias("copies")
