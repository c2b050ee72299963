"""Rejects documents that are unlike most of their language and source. Uses built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from failwatch.llm import robust_scatter
from failwatch.llm.documents import (
    document_key,
    to_keyed_rows,
    materialize,
    text_or_empty,
)
from failwatch.llm.text_statistics import text_statistics
from failwatch.operators.sifting import bloom_split

_PEER_GROUP_COLUMNS = ("lang", "source")


@dataclass(frozen=True)
class QualityRules:
    """Two fixed rules, and the settings of the outlier test for the documents that pass them."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # The share of a group that its estimate rests on. The rest may be junk without moving it.
    support: float = 0.6
    # The share of normally distributed documents that the distance limit keeps.
    confidence: float = 0.9999
    # An estimate that rests on so many documents counts 63%, and that of the wider group around it the rest.
    trust_rows: float = 20


def score_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: ``doc_id``, its ``text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it is too short or repeats itself, as null and empty texts do. The others are
    kept unless their Mahalanobis ``distance`` from the robust centre of their ``lang`` and ``source`` is too large.
    A source's estimate leans on its language's, and that on the corpus's, the more so the fewer documents it has. The
    rates of a document shorter than the median vary more by chance, and its distance is scaled down to match.

    A null language or source is one like any other. Repeated rows all count and get the same verdict, whatever their
    ids, and rows at the same distance enter an estimate together. An empty table gives no rows.
    """
    return _score_documents(docs, rules).select("key.doc_id", "*").drop("key")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps."""
    rejected = materialize(
        _score_documents(docs, rules).filter("not kept").select("key").distinct()
    )
    doubtful, untouched = bloom_split(
        to_keyed_rows(docs, *_PEER_GROUP_COLUMNS), rejected, "key"
    )
    return untouched.union(doubtful.join(rejected, "key", "left_anti")).select("doc.*")


def _score_documents(docs: DataFrame, rules: QualityRules) -> DataFrame:
    words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    base_failed = (words < max(rules.min_words, 1)) | (
        100 * repeated > rules.max_repeat_percent * words
    )
    counted = docs.select(
        document_key(*_PEER_GROUP_COLUMNS),
        F.inline(F.array(text_statistics(text_or_empty()))),
    )
    statistics = materialize(counted.withColumn("base_failed", base_failed))

    features = _build_features()
    resolutions = [
        nudged - value for nudged, value in zip(_build_features(nudge=1), features)
    ]
    language = F.xxhash64(F.lit("lang"), "key.lang")
    groups = F.array(F.lit(0), language, F.xxhash64(language, "key.source"))
    columns = robust_scatter.point_columns(features, resolutions) | {"groups": groups}
    points = materialize(
        statistics.filter("not base_failed")
        .withColumns(columns)
        .select("n_words", *columns)
    )
    estimates = robust_scatter.fit_hierarchical(
        points, len(features), 3, rules.support, rules.trust_rows
    )

    usual_words = points.agg(F.median(words)).first()[0] or 1
    squared = F.abs(
        robust_scatter.squared_mahalanobis_distance(len(features))
    ) * F.least(words / usual_words, F.lit(1.0))
    limit = robust_scatter.chi_square_quantile(rules.confidence, len(features)) ** 0.5
    return (
        statistics.withColumns(
            {
                "group": groups[2],
                "features": F.when(~F.col("base_failed"), columns["features"]),
            }
        )
        .join(estimates, "group", "left")
        .select(*statistics.columns, F.sqrt(squared).alias("distance"))
        .withColumn("kept", F.coalesce(F.col("distance") <= limit, F.lit(False)))
    )


def _build_features(nudge: int = 0) -> list[Column]:
    """Rates under logarithms and square roots, which steady their variances, with ``nudge`` added to each count.

    Length itself is no feature, since a long document is not a bad one. The share of distinct words would fall with
    it, and is therefore that of the text's average segment.
    """
    chars = F.col("word_chars")
    words = F.col("n_words")
    segments = F.col("n_segments")
    return [
        F.log((chars + nudge) / words),
        F.sqrt((F.col("n_symbols") + nudge) / chars),
        F.sqrt((F.col("n_mixed_words") + nudge) / words),
        F.sqrt((F.col("n_capital_words") + nudge) / words),
        F.sqrt((F.col("n_dup_lines") + nudge) / F.col("n_lines")),
        F.log1p((F.col("n_fresh_words") + nudge) / segments)
        / F.log1p(words / segments),
    ]
