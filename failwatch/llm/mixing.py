"""Mixes sources to target weights using weighted fair queueing.

Each source is a queue of its shuffled documents, repeated for each epoch. A document's virtual finish time is its
queue's cumulative word count divided by the source's target. Sorting all queues by finish time interleaves them so
that every prefix has the target proportions, and the mix is the prefix that fits the budget.

Running totals are computed over evenly sized ranges, so neither a large source nor many sources cause task skew.
Only document sizes are sorted; the text is shuffled after the mix has been planned.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failwatch.llm.documents import (
    document_key,
    to_keyed_rows,
    materialize,
    text_or_empty,
)
from failwatch.llm.words import WORD_PATTERN
from failwatch.operators.keyed import null_safe_join
from failwatch.operators.ordered import with_running_totals


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: document ``sizes``, per-source ``targets`` and the ``schedule`` of sampled documents."""

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def summary(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` per input row."""
        sample_counts = self.schedule.groupBy("key").agg(F.count("*").alias("turns"))
        joined = null_safe_join(
            self.sizes.join(sample_counts, "key", "left"),
            self.targets,
            ["source"],
            "inner",
        )
        sampled_words = F.col("size") * F.coalesce("turns", F.lit(0))
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` in mix order, once for each time they are sampled."""
        positions = self.schedule.groupBy("key").agg(
            F.collect_list("position").alias("positions")
        )
        sampled = (
            to_keyed_rows(docs, "source")
            .join(positions, "key")
            .select("doc", F.explode("positions").alias("position"))
        )
        return sampled.orderBy("position").select("doc.*")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return the ``key``, ``source`` and ``size`` (word count) of every row."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    return materialize(
        docs.select(document_key("source"), "source", word_count.alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = with_running_totals(
        sizes.select("source").distinct(), [], [F.asc_nulls_last("source")]
    )
    weight = F.lit([float(weight) for weight in pattern])[
        ((F.col("position") - 1) % len(pattern)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_epochs: int,
    seed: int = 1,
) -> MixPlan:
    """Allocate ``budget_share`` times the total word count across sources by ``weights`` (one row per ``source``).

    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the others by weight.
    Documents are never split, and the mix is deterministic for a given input and seed, regardless of partitioning.

    A null source is treated like any other. Sources without a positive weight and documents without words are
    excluded. Rows with the same id, text and source are scheduled together. Ties in finish time are broken by document
    id. Empty input produces an empty mix, and extra columns pass through without being read.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget cannot be negative, and at least one epoch is needed."
        )
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        null_safe_join(
            source_sizes, weights.select("source", "weight"), ["source"], "left"
        )
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = materialize(_allocate_budget(sources, budget, max_epochs))

    entries = (
        sizes.filter("size > 0")
        .groupBy("key", "source")
        .agg(F.sum("size").alias("words"))
    )
    epoch_entries = entries.withColumn(
        "epoch", F.explode(F.lit(list(range(max_epochs))))
    )
    epoch_entries = epoch_entries.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "key")
    )
    queued = with_running_totals(
        epoch_entries,
        ["source"],
        [F.col("epoch"), F.col("draw"), F.col("key")],
        ["words"],
    )

    finish_times = null_safe_join(
        queued, targets.filter("target > 0"), ["source"], "inner"
    )
    finish_times = materialize(
        finish_times.select(
            "key",
            "words",
            (F.col("running_words") / F.col("target")).alias("finish_time"),
        )
    )
    merged = with_running_totals(
        finish_times, [], [F.col("finish_time"), F.col("key")], ["words"]
    )
    schedule = merged.filter(F.col("running_words") <= budget).select(
        "key", "position", "finish_time"
    )
    return MixPlan(sizes, targets, materialize(schedule))


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by water-filling: each source gets its weight times a common level, up to its cap.

    Sources saturate in order of cap / weight. Assuming that the first n are capped gives a lower bound on the level,
    which is exact when n is the true number of capped sources. The level is therefore the maximum of these bounds.
    """
    cap, weight = F.col("cap"), F.col("weight")
    sources = sources.withColumns(
        {"cap": F.col("source_size") * max_epochs, "weight": weight.cast("double")}
    )
    weighted = sources.filter(weight > 0).withColumn("headroom", cap / weight)
    cumulative = with_running_totals(
        weighted, [], [F.desc("headroom"), F.col("source")], ["cap", "weight"]
    )
    level = F.max(
        (budget - (F.col("total_cap") - F.col("running_cap"))) / F.col("running_weight")
    )
    target = F.when(
        weight > 0,
        F.least(cap.cast("double"), weight * (cumulative.agg(level).first()[0] or 0.0)),
    )
    return sources.select(
        "source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target")
    )
