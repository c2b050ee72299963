"""Unpivot columns into rows, so that several results can be computed in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def stack(
    label_col: str, columns_by_label: Mapping[str | int, Mapping[str, Column]]
) -> Column:
    """Unpivot each row into one row per label, with the label in ``label_col`` followed by that label's columns."""
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(column.alias(name) for name, column in columns.items())
        )
        for label, columns in columns_by_label.items()
    ]
    return F.inline(F.array(*structs))
