"""Minimum-covariance-determinant estimates for many groups at once, from built-in functions only.

Starting at the medians, concentration steps (Rousseeuw and Van Driessen, 1999) refit each group on its rows nearest
to the current estimate, until the determinant stops falling. A step is one pass: tasks sum the moments of their rows
per thin shell of distance, and only these sums are shuffled, so a group may have any size.

No scale is set by hand. The start takes its spreads from the quartiles. The only ridge is the median *resolution* of a
feature, the step that one more count would make, which gives constant features and single rows a distance.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from failwatch.llm.documents import materialize

# Features are rounded to binary fractions, whose sums are exact and so do not depend on the order of the rows.
_STEPS_PER_UNIT = 1024
_SHELLS_PER_LOG_UNIT = 32
_PARTS_PER_SHELL = 64
_MIN_IMPROVEMENT = 0.01
_NORMAL_UPPER_QUARTILE = NormalDist().inv_cdf(0.75)


def point_columns(
    features: Sequence[Column], resolutions: Sequence[Column]
) -> dict[str, Column]:
    """The ``features`` and ``resolutions`` that a fit reads, rounded so that their quantiles are sums of few counts."""
    coarse = (
        F.pow(2, F.rint(2 * F.log2(F.greatest(step, F.lit(1 / _STEPS_PER_UNIT)))) / 2)
        for step in resolutions
    )
    rounded = (F.rint(value * _STEPS_PER_UNIT) / _STEPS_PER_UNIT for value in features)
    return {"features": F.array(*rounded), "resolutions": F.array(*coarse)}


def fit(points: DataFrame, dimensions: int, support: float) -> DataFrame:
    """For each ``group``, its ``size``, and the ``centre`` and ``scatter`` of the tightest ``support`` of its rows.

    A point lists the ``groups`` that it belongs to. Matrices are flat, and ``precision`` is the scatter's inverse.
    """
    if not 0.5 <= support < 1:
        raise ValueError("The support must be at least a half and below 1.")
    scatter = F.zip_with("covariance", "ridge", lambda cell, more: cell + more)
    new = F.struct(F.col("mean").alias("centre"), scatter.alias("scatter"))
    inverse = _invert_matrix(F.col("new.scatter"), dimensions)
    gain = F.col("log_determinant") - F.col("inverse.log_determinant")
    sources = {
        "centre": "new",
        "scatter": "new",
        "precision": "inverse",
        "log_determinant": "inverse",
    }
    better = {
        name: F.when(gain > 0, F.col(source)[name]).otherwise(F.col(name))
        for name, source in sources.items()
    }
    better["is_improving"] = F.coalesce(gain > _MIN_IMPROVEMENT, F.lit(False))

    members = points.select(F.explode("groups").alias("group"), "features")
    models = materialize(_initial_estimates(points, dimensions))
    while not models.filter("is_improving").isEmpty():
        refitted = _concentration_step(
            members.join(models.filter("is_improving"), "group"), dimensions, support
        )
        compared = (
            models.join(refitted, "group", "left")
            .withColumn("new", new)
            .withColumn("inverse", inverse)
        )
        models = materialize(compared.withColumns(better).select(models.columns))
    return models.select("group", "size", *sources)


def fit_hierarchical(
    points: DataFrame, dimensions: int, levels: int, support: float, trust_rows: float
) -> DataFrame:
    """The ``centre`` and ``precision`` of each narrowest ``group``, where ``groups`` goes from the widest inwards.

    Every estimate is mixed with that of the group around it, as two populations would be. Its own part rises smoothly
    with the rows that it rests on, to 63% at ``trust_rows`` and 98% at twice as many. So a few rows are judged as
    members of the wider group and many by themselves, by one formula. Since few rows always look tighter than their
    population, a scatter is first widened by its number of parameters per row.
    """
    rows = F.col("size") * support
    parameters = dimensions * (dimensions + 3) // 2
    own = fit(points, dimensions, support).select(
        "group",
        (-F.expm1(-((rows / trust_rows) ** 2))).alias("part"),
        F.col("centre").alias("own_centre"),
        F.transform("scatter", lambda cell: cell * (1 + parameters / rows)).alias(
            "own_scatter"
        ),
    )
    part, gaps = F.col("part"), F.col("gaps")

    def mixed(cell: Column, place: Column) -> Column:
        between = gaps[(place / dimensions).cast("int")] * gaps[place % dimensions]
        return part * F.col("own_scatter")[place] + (1 - part) * (cell + part * between)

    def at_level(rows: DataFrame, level: int) -> DataFrame:
        return rows.withColumn("group", F.col("groups")[level]).join(own, "group")

    names = "groups", "group", "centre", "scatter"
    widest = at_level(materialize(points.select("groups").distinct()), 0)
    estimates = widest.select("groups", "group", "own_centre", "own_scatter").toDF(
        *names
    )
    for level in range(1, levels):
        both = at_level(estimates, level).withColumn(
            "gaps", F.zip_with("own_centre", "centre", lambda a, b: a - b)
        )
        centre = F.zip_with("centre", gaps, lambda value, gap: value + part * gap)
        estimates = both.select(
            "groups", "group", centre, F.transform("scatter", mixed)
        ).toDF(*names)
    precision = _invert_matrix(F.col("scatter"), dimensions)["precision"]
    return materialize(
        estimates.select("group", "centre", precision.alias("precision"))
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """The squared Mahalanobis distance of ``features`` under the ``centre`` and ``precision`` beside them."""
    offsets = [
        F.col("features")[axis] - F.col("centre")[axis] for axis in range(dimensions)
    ]
    return sum(
        offsets[row]
        * offsets[column]
        * F.col("precision")[row * dimensions + column]
        * (1 if row == column else 2)
        for row, column in combinations_with_replacement(range(dimensions), 2)
    )


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chance that a chi-square variable is at most ``value``, by the series of the incomplete gamma function."""
    shape, half = degrees / 2, value / 2
    terms = range(int(value) + 100)
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in terms
    )


def chi_square_quantile(share: float, degrees: int) -> float:
    """The inverse of ``chi_square_share``."""
    low, high = 0.0, 10.0 * degrees + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi_square_cdf(middle, degrees) < share else (low, middle)
        )
    return high


def _initial_estimates(points: DataFrame, dimensions: int) -> DataFrame:
    """Each group's medians, with the distance to the nearer quartile as spread. Junk on one side cannot widen that."""
    values = points.select(
        "groups",
        F.posexplode(F.concat("features", "resolutions")).alias("axis", "value"),
    )
    by_group = (
        values.groupBy(values.columns).count().withColumn("group", F.explode("groups"))
    )
    counts = by_group.groupBy("group", "axis", "value").agg(
        F.sum("count").alias("count")
    )
    axis = Window.partitionBy("group", "axis")
    totals = {
        "size": F.sum("count").over(axis),
        "reached": F.sum("count").over(axis.orderBy("value")),
    }
    low, middle, high = (
        F.min(F.when(4 * F.col("reached") >= k * F.col("size"), F.col("value")))
        for k in (1, 2, 3)
    )
    spread = F.least(middle - low, high - middle) / _NORMAL_UPPER_QUARTILE
    summary = F.struct("axis", middle.alias("median"), spread.alias("spread")).alias(
        "summary"
    )
    by_axis = counts.withColumns(totals).groupBy("group", "size", "axis").agg(summary)
    axes = by_axis.groupBy("group", "size").agg(
        F.sort_array(F.collect_list("summary")).alias("axes")
    )

    def diagonal(entries: Sequence[Column]) -> Column:
        return F.array(
            *(
                entry if a == b else F.lit(0.0)
                for a, entry in enumerate(entries)
                for b in range(dimensions)
            )
        )

    ridge = [
        F.col("axes")[dimensions + number]["median"] ** 2
        for number in range(dimensions)
    ]
    weights = [
        1 / (F.col("axes")[number]["spread"] ** 2 + ridge[number])
        for number in range(dimensions)
    ]
    start = {
        "centre": F.slice("axes.median", 1, dimensions),
        "scatter": F.lit(None).cast("array<double>"),
        "precision": diagonal(weights),
        "log_determinant": F.lit(math.inf),
        "ridge": diagonal(ridge),
        "is_improving": F.lit(True),
    }
    return axes.withColumns(start).drop("axes")


def _concentration_step(
    points: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Each group's ``mean`` and ``covariance``, from the inner shells that hold its support.

    The outermost of them counts in part, so that every step rests on the same weight and determinants compare.
    """
    axes = range(dimensions)
    feature = F.col("features")
    moments = {"n": F.lit(1.0)} | {f"sum_{axis}": feature[axis] for axis in axes}
    moments |= {
        f"sum_{a}_{b}": feature[a] * feature[b]
        for a, b in combinations_with_replacement(axes, 2)
    }
    shell = F.floor(
        F.log1p(F.abs(squared_mahalanobis_distance(dimensions))) * _SHELLS_PER_LOG_UNIT
    ).alias("shell")
    shells = points.groupBy("group", shell).agg(
        *(F.sum(value).alias(name) for name, value in moments.items())
    )

    group = Window.partitionBy("group")
    lacking = F.sum("n").over(group) * support - (
        F.sum("n").over(group.orderBy("shell")) - F.col("n")
    )
    parts = F.ceil(F.least(lacking / F.col("n"), F.lit(1.0)) * _PARTS_PER_SHELL)
    inner = shells.withColumn("parts", parts).filter("parts > 0")
    totals = {name: F.sum(F.col(name) * F.col("parts")) for name in moments}
    means = inner.groupBy("group").agg(
        *((total / totals["n"]).alias(name) for name, total in totals.items())
    )

    # The inner rows of normal data vary less than all of them, by this factor.
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )

    def scatter(a: int, b: int) -> Column:
        covariance = F.col(f"sum_{min(a, b)}_{max(a, b)}") - F.col(f"sum_{a}") * F.col(
            f"sum_{b}"
        )
        return covariance * consistency

    mean = F.array(*(f"sum_{axis}" for axis in axes)).alias("mean")
    return means.select(
        "group",
        mean,
        F.array(*(scatter(a, b) for a in axes for b in axes)).alias("covariance"),
    )


def _invert_matrix(matrix: Column, size: int) -> Column:
    """The inverse (``precision``) and ``log_determinant`` of a positive definite matrix, by Gauss-Jordan steps."""

    def eliminate(state: Column, k: Column) -> Column:
        cells = state["precision"]
        pivot = cells[k * size + k]

        def updated(cell: Column, place: Column) -> Column:
            row = (place / size).cast("int")
            column = place % size
            return (
                F.when((row == k) & (column == k), 1 / pivot)
                .when(row == k, cell / pivot)
                .when(column == k, -cell / pivot)
                .otherwise(
                    cell - cells[row * size + k] * cells[k * size + column] / pivot
                )
            )

        return state_of(
            F.transform(cells, updated), state["log_determinant"] + F.log(pivot)
        )

    def state_of(cells: Column, log_determinant: Column) -> Column:
        return F.struct(
            cells.alias("precision"), log_determinant.alias("log_determinant")
        )

    return F.aggregate(
        F.lit(list(range(size))), state_of(matrix, F.lit(0.0)), eliminate
    )
