"""Test that keys with one row in each report are compared without unpivoting the rows."""

from pyspark.sql.functions import lit

from locusrank.audits import reports
from locusrank.plans.scratch import materialize
from locusrank.sources.schemas import REPORT
from tests.support import make_arrow_table


def test_one_to_one_matches_are_compared_without_unpivoting(spark, monkeypatch):
    def make_report(archived, overrides):
        rows = [
            {"loci": i, "rf_score": 0.5, "sd_per_locus": 0.1, **override}
            for i, override in enumerate(overrides)
        ]
        return spark.createDataFrame(make_arrow_table(REPORT, rows)).withColumn(
            "archived", lit(archived)
        )

    changes = [
        {"sd_per_locus": 0.1 + 5e-10},
        {"rf_score": 0.5 + 5e-10},
        {"sd_per_locus": None, "source": "study"},
    ]
    reports_df = materialize(
        make_report(True, [{}] * 3).union(make_report(False, changes))
    )
    materialized = []
    monkeypatch.setattr(
        reports,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    actual = {
        row.loci: (row.status, row.differing_columns)
        for row in reports.compare_reports(reports_df).collect()
    }
    assert actual == {
        0: ("same", []),
        1: ("differs", ["RF Score"]),
        2: ("differs", ["SD_Per_Locus", "Source"]),
    }
    assert max(df.count() for df in materialized) <= len(changes)
