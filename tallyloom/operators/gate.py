"""Quality gate: pass with zero offending rows, else export them and fail.

The offending rows are computed once and written as Parquet next to the report;
the count, the CSV export, the per-label summary and the display sample all read
that written table, so the (possibly expensive) check runs a single time and a
lost executor only costs a re-read of finished files.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.sinks.files import export_report


class GateFailed(AssertionError):
    """Raised by ``GateResult.raise_if_failed`` when offending rows exist."""


@dataclass
class GateResult:
    passed: bool
    offenders: int
    report_path: str
    offending_rows: DataFrame
    summary: list = field(default_factory=list)
    sample: list = field(default_factory=list)

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise GateFailed(
                f"{self.offenders} offending row(s); report written to {self.report_path}; "
                f"summary {self.summary}"
            )


def quality_gate(
    spark: SparkSession,
    offenders: DataFrame,
    report_path: str,
    stage_path: str,
    summary_by: str | None = None,
    sample_order: list[str] | None = None,
    sample_size: int = 10,
    sep: str = ";",
    single_file: bool = False,
) -> GateResult:
    """Run a check's offending rows through the gate.

    The report is rewritten on every run, also when the gate passes (then it holds
    the header only), so an earlier failure never lingers.  ``<report_path>-verdict``
    holds one JSON object with ``passed``, the number of offending rows, their number
    by ``summary_by`` and the first rows in ``sample_order``.
    """
    offenders.write.mode("errorifexists").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    count = staged.count()
    export_report(staged, report_path, sep=sep, single_file=single_file)
    summary = []
    if summary_by and count:
        summary = [tuple(r) for r in staged.groupBy(summary_by).count().orderBy(summary_by).collect()]
    sample = []
    if sample_order and count:
        order = [F.col(c).asc_nulls_first() for c in sample_order]
        sample = staged.orderBy(*order).limit(sample_size).collect()
    verdict = {"passed": count == 0, "offenders": count, "summary": {str(k): n for k, n in summary},
               "sample": [r.asDict() for r in sample]}
    text = json.dumps(verdict, ensure_ascii=False, default=str)
    spark.createDataFrame([(text,)], "verdict string").coalesce(1).write.mode("overwrite").text(f"{report_path}-verdict")
    return GateResult(count == 0, count, report_path, staged, summary, sample)
