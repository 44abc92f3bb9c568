"""Test multiline CSV reads across many input splits, using Python's csv module as the reference."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from locusrank.sources.readers import read_table
from locusrank.sources.records import MalformedFileError
from tests.support import assert_same_rows, final_plan, settings, write_text

SCHEMA = {"id": "bigint", "one": "string", "other": "string"}
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_round_trip_across_splits(spark, tmp_path, line_end):
    rng = random.Random(0)
    fragments = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "\nid,one,other\n",
    ]
    rows = [
        (
            i,
            *(
                "x" + "".join(rng.choices(fragments, k=rng.randrange(6)))
                for _ in range(2)
            ),
        )
        for i in range(600)
    ]
    rows += [(600, "plain line\n" * 900, "over several blocks"), rows[5]]
    for name, file_rows in (("a.csv", rows[:100]), ("b.csv", rows[100:])):
        with (tmp_path / name).open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [SCHEMA, [], *file_rows]
            )
    with settings(spark, SMALL_PARTITION_SETTINGS):
        assert_same_rows(read_table(spark, str(tmp_path), SCHEMA, multiline=True), rows)


def test_single_file_is_read_in_parallel_without_unnecessary_shuffle(spark, tmp_path):
    lines = ['"ID","one","other"', *(f'{i},"a, ""b""",NA' for i in range(1000))]
    with settings(spark, SMALL_PARTITION_SETTINGS):
        single_line_df = read_table(
            spark, write_text(tmp_path / "plain.csv", *lines), SCHEMA, multiline=True
        )
        assert_same_rows(single_line_df, [(i, 'a, "b"', None) for i in range(1000)])
        assert "Exchange" not in final_plan(single_line_df)
        multiline_df = read_table(
            spark,
            write_text(tmp_path / "broken.csv", *lines, '0,"a', 'b",c'),
            SCHEMA,
            multiline=True,
        )
        task_counts = (
            multiline_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
        assert (
            sum(row["count"] for row in task_counts) == 1001
            and max(row["count"] for row in task_counts) < 200
        )


@pytest.mark.parametrize(
    "lines, fault",
    [(["id,one,other", '1,"a,b'], "never closed"), (["id,other,one"], "header")],
)
def test_malformed_file_error_includes_file_name(spark, tmp_path, lines, fault):
    write_text(tmp_path / "good.csv", "id,one,other", *["1,a,b"] * 50)
    write_text(tmp_path / "bad.csv", *lines)
    with pytest.raises(MalformedFileError, match=f"bad.csv .*{fault}"):
        read_table(spark, str(tmp_path), SCHEMA, multiline=True)
