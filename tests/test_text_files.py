"""Tests that CSV records read across file splits match the original records."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from failwatch.sources import text_files
from tests.builders import values
from tests.comparing import plan_of

HEADER = "number,first,second"


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "0")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_handles_quoted_newlines_and_unescaped_quotes_across_splits(
    spark, tmp_path, small_splits, line_end
):
    rng = random.Random(len(line_end))

    def make_random_field():
        quoted_field = (
            '"'
            + "".join(rng.choices(["a", ",", '""', "\n", "\r\n"], k=rng.randrange(7)))
            + '"'
        )
        return rng.choice([quoted_field, quoted_field, "", "plain", '5" disk', 'odd"'])

    mixed_records = [
        f"{number},{make_random_field()},{make_random_field()}" for number in range(300)
    ]
    mixed_records[100] = '100,"' + "spans,whole,splits\n" * 120 + f'\n{HEADER}\n",x'
    mixed_records += [f"{number},calm,tail" for number in range(300, 450)]
    single_line_records = [f'{number},"a,b",odd"' for number in range(450, 500)]
    for file_name, records in {
        "tangled.csv": mixed_records,
        "plain.csv": single_line_records,
    }.items():
        (tmp_path / file_name).write_bytes(
            line_end.join([HEADER, "", *records, ""]).encode()
        )
    assert values(
        text_files.read_records(spark, str(tmp_path), HEADER), "line"
    ) == sorted(mixed_records + single_line_records)


def test_single_line_records_are_read_in_parallel_without_shuffle(
    spark, tmp_path, small_splits
):
    (tmp_path / "one.csv").write_text(
        "\n".join([HEADER, *(f'{number},"say ""hi""",' for number in range(200))])
    )
    records_df = text_files.read_records(spark, str(tmp_path), HEADER)
    assert "Exchange" not in plan_of(records_df)
    partition_ids = values(
        records_df.select(F.spark_partition_id().alias("task")), "task"
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) > 3


def test_unclosed_quote_raises_error(spark, tmp_path):
    (tmp_path / "cut.csv").write_text(f'{HEADER}\n1,"cut\nshort')
    with pytest.raises(PySparkException, match="Unclosed quote.*cut.csv"):
        text_files.read_records(spark, str(tmp_path), HEADER)
