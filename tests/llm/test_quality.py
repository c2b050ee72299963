"""Test text statistics against plain Python, and robust estimates against NumPy and held-out labels."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from failwatch.llm import queries, robust_scatter
from failwatch.llm.quality import score_quality, filter_by_quality
from tests.llm.corpus import (
    SCHEMA,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    read_corpus_rows,
    words_of,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
CONSISTENCY_FACTOR = 0.6 / robust_scatter.chi_square_cdf(
    robust_scatter.chi_square_quantile(0.6, 6), 8
)
DISTANCE_THRESHOLD = 27.856**0.5


def reference_statistics(doc_id, text, *_):
    words = words_of(text)
    lines = list(filter(words_of, (text or "").split("\n")))
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    n_repeated = len(
        {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def reference_features(text, delta=0):
    words = words_of(text)
    lines = list(filter(words_of, text.split("\n")))
    n_chars, n_symbols = len("".join(words)), sum(map(text.count, "#*$%&|<>"))
    n_non_alpha, n_upper = (
        sum(bool(regex.search(pattern, word)) for word in words)
        for pattern in (r"[^\pL\pM]", r"\p{Lu}")
    )
    counts = (
        np.array([n_symbols, n_non_alpha, n_upper, len(lines) - len(set(lines))])
        + delta
    )
    rates = np.sqrt(counts / [n_chars, len(words), len(words), len(lines)])
    n_segments = -(-len(words) // 200)
    n_distinct = sum(
        len(
            set(
                words[n * len(words) // n_segments : (n + 1) * len(words) // n_segments]
            )
        )
        for n in range(n_segments)
    )
    lexical_diversity = np.log1p((n_distinct + delta) / n_segments) / np.log1p(
        len(words) / n_segments
    )
    return [np.log((n_chars + delta) / len(words)), *rates, lexical_diversity]


def squared_mahalanobis_distances(points, centre, scatter):
    return np.einsum(
        "ni,ij,nj->n", points - centre, np.linalg.inv(scatter), points - centre
    )


def reference_robust_estimate(points, resolutions, parent=None):
    """Run concentration steps from the medians, then shrink towards the parent group's estimate, if given."""
    q1, centre, q3 = np.quantile(
        points, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf"
    )
    ridge = np.diag(np.quantile(resolutions, 0.5, axis=0, method="inverted_cdf") ** 2)
    scatter = (
        np.diag((np.minimum(centre - q1, q3 - centre) / 0.6744897501960817) ** 2)
        + ridge
    )
    support_size = 0.6 * len(points)
    log_det = np.inf
    improvement = np.inf
    while improvement > 0.01:
        bins = np.floor(
            np.log1p(squared_mahalanobis_distances(points, centre, scatter)) * 32
        )
        bin_fractions = (support_size - (bins < bins[:, None]).sum(axis=1)) / (
            bins == bins[:, None]
        ).sum(axis=1)
        weights = np.ceil(bin_fractions.clip(0, 1) * 64)
        mean = np.average(points, axis=0, weights=weights)
        covariance = (points - mean).T * weights @ (
            points - mean
        ) / weights.sum() * CONSISTENCY_FACTOR + ridge
        if (improvement := log_det - np.linalg.slogdet(covariance)[1]) > 0:
            centre = mean
            scatter = covariance
            log_det = np.linalg.slogdet(covariance)[1]
    scatter = scatter * (1 + 27 / support_size)
    group_weight = 1 - np.exp(-((support_size / 20) ** 2))
    if parent is None:
        return centre, scatter
    shift = centre - parent[0]
    return parent[0] + group_weight * shift, group_weight * scatter + (
        1 - group_weight
    ) * (parent[1] + group_weight * np.outer(shift, shift))


def reference_distances(rows):
    docs = pd.DataFrame(
        [row for row in rows if not reference_statistics(*row)[-1]],
        columns=SCHEMA.names,
    )
    features, perturbed = (
        np.array([reference_features(text, delta) for text in docs.text])
        for delta in (0, 1)
    )
    points = np.rint(features * 1024) / 1024
    resolutions = 2 ** (
        np.rint(2 * np.log2(np.maximum(perturbed - features, 2**-10))) / 2
    )
    corpus_estimate = reference_robust_estimate(points, resolutions)
    squared_distances = np.zeros(len(docs))
    for _, lang_docs in docs.groupby("lang"):
        lang_estimate = reference_robust_estimate(
            points[lang_docs.index], resolutions[lang_docs.index], corpus_estimate
        )
        for indices in lang_docs.groupby("source").groups.values():
            squared_distances[indices] = squared_mahalanobis_distances(
                points[indices],
                *reference_robust_estimate(
                    points[indices], resolutions[indices], lang_estimate
                ),
            )
    lengths = docs.text.map(words_of).map(len)
    return dict(
        zip(
            docs.doc_id,
            np.sqrt(squared_distances * np.minimum(lengths / lengths.median(), 1)),
        )
    )


def test_corpus_verdicts_match_reference_and_labels(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    distances = reference_distances(read_corpus_rows(medium_dir))
    assert dict(
        verdicts_df.select("doc_id", "distance").dropna().collect()
    ) == pytest.approx(distances, rel=1e-6)
    assert to_multiset(verdicts_df.where("kept").select("doc_id")) == to_multiset(
        [doc_id] for doc_id in distances if distances[doc_id] <= DISTANCE_THRESHOLD
    )
    assert to_multiset(verdicts_df.select(BASE_COLUMNS)) == to_multiset(
        reference_statistics(*row) for row in read_corpus_rows(medium_dir)
    )
    assert verdicts_df.where("kept and base_failed").count() == 0
    labelled_df = verdicts_df.where("not base_failed").join(
        queries.read_corpus(spark, medium_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.05


@pytest.mark.usefixtures("saturated_filter")
def test_edge_case_rows_and_repetitive_texts(spark):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices(["a ", "b ", "#\n", " \n"], k=n)))
        for n in range(80)
    ]
    rows += [
        (8, "x " * 100_000),
        (9, "\n".join(map(str, range(100_000)))),
        (10, "a " * 5),
        (11, "a " * 6),
    ]
    docs_df = documents(spark, rows)
    verdicts_df = score_quality(docs_df)
    filtered_df = filter_by_quality(docs_df)
    assert to_multiset(verdicts_df.select(BASE_COLUMNS)) == to_multiset(
        reference_statistics(*row) for row in rows
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        verdicts_df.where("kept").select("doc_id")
    )


@pytest.mark.usefixtures("many_tasks")
def test_detects_outliers_per_source_without_masking(spark):
    # The uppercase texts are synthetic: outliers in one source, but the norm in the other.
    rows = [
        (
            n,
            generate_text(100, n).upper() if n < 30 else generate_text(100, n),
            "en",
            "forum",
        )
        for n in range(100)
    ]
    rows += [
        (n, generate_text(100, n).upper(), "en", "telegrams") for n in range(100, 140)
    ]
    assert {
        row.doc_id
        for row in score_quality(documents(spark, rows)).where("not kept").collect()
    } == set(range(30))


def test_detects_outliers_in_small_sources_and_correlated_features(spark):
    def make_styled_text(seed, n_capitals, n_commas):
        words = generate_text(400, seed).lower().replace(".", "").split()
        cased_words = (
            word.capitalize() if i < n_capitals else word
            for i, word in enumerate(words)
        )
        return " ".join(
            word + "," * (i < n_commas) for i, word in enumerate(cased_words)
        )

    # The junk is synthetic. In the second language, capital and comma counts are equal in all texts but the last.
    junk_texts = (
        generate_text(400, 1).upper(),
        generate_text(400, 2).replace(" ", "$$$ "),
        " ".join(map(str, range(1000, 1400))),
    )
    rows = [
        (n, text, "en", f"small {n}")
        for n, text in enumerate([*junk_texts, generate_text(400, 3)])
    ]
    rows += [(n, generate_text(400, n), "en", "large") for n in range(100, 200)]
    style_counts = {n: round(random.Random(n).gauss(120, 25)) for n in range(200, 400)}
    rows += [
        (n, make_styled_text(n, count, count), "de", "large")
        for n, count in style_counts.items()
    ]
    rows += [(400, make_styled_text(400, 90, 150), "de", "large")]
    assert {
        row.doc_id
        for row in score_quality(documents(spark, rows)).where("not kept").collect()
    } == {0, 1, 2, 400}


def test_long_texts_are_scored_by_style_not_length(spark):
    # The last text is synthetic keyword stuffing: normally formatted sentences sampled from only 100 words.
    stuffing = random.Random(1).choices(
        generate_text(100, 1).lower().replace(".", "").split(), k=12_000
    )
    sentences = (
        " ".join(stuffing[i : i + 12]).capitalize() + "."
        for i in range(0, len(stuffing), 12)
    )
    rows = [(n, generate_text(200, n)) for n in range(100)]
    rows += [
        (100, generate_text(201, 100)),
        (101, generate_text(5_000, 101)),
        (102, generate_text(120_000, 102)),
        (103, " ".join(sentences)),
    ]
    assert to_multiset(
        score_quality(documents(spark, rows))
        .where("not kept")
        .select("doc_id", "base_failed")
    ) == to_multiset([(103, False)])


def test_robust_fit_converges_to_fixed_point_and_ignores_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 80, 0], [80, 100, 20], [0, 20, 50]])
    outliers = rng.normal([40, -40, 0], 2, (1000, 3))
    samples = np.vstack(
        [rng.multivariate_normal([5, 0, -5], covariance, 4000), outliers]
    )
    points_df = spark.createDataFrame(samples.tolist(), "a double, b double, c double")
    columns = robust_scatter.point_columns(
        [F.col(name) for name in "abc"], [F.lit(1.0)] * 3
    )
    points_df = points_df.withColumns(columns | {"groups": F.lit([0])})
    model = robust_scatter.fit(points_df, dimensions=3, support=0.6).first()

    precision = np.reshape(model.precision, (3, 3))
    offsets = samples - model.centre
    nearest = np.argsort(np.einsum("ni,ij,nj->n", offsets, precision, offsets))[:3000]
    assert nearest.max() < 4000
    assert model.centre == pytest.approx(samples[nearest].mean(axis=0), abs=0.2)
    assert np.linalg.inv(precision) == pytest.approx(
        np.cov(samples[nearest].T) * 2.0567 + np.eye(3), abs=8
    )
    assert model.log_determinant == pytest.approx(-np.linalg.slogdet(precision)[1])


def test_chi_square_quantiles_match_tabulated_values():
    assert robust_scatter.chi_square_quantile(0.975, 6) == pytest.approx(
        14.449, abs=1e-3
    )
    assert robust_scatter.chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_empty_input(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0
