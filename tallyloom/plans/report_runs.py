"""Write a set of reports in a single resumable run."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from tallyloom.functions.numbers import MONEY_TOTAL
from tallyloom.operators.reshaping import union_tagged
from tallyloom.session import map_concurrently, scratch_scope
from tallyloom.sources.csv_files import CsvFormat
from tallyloom.sources.store import Outputs
from tallyloom.sources.tables import create_single_row_df


@dataclass(frozen=True)
class Report:
    """A single output of a run. The ``control`` column is summed into a control total for completeness checks.

    Written as a Parquet table, or as CSV files if ``csv_schema`` provides the schema for reading them back.
    """

    name: str
    control: str | None
    build: Callable[[], DataFrame]
    csv_schema: StructType | None = None


class ReportRun:
    """A resumable run, identified by its output location. Rerunning it builds only the unfinished outputs.

    Resuming with different ``settings`` raises ``ValueError``, so reports built with different settings never mix.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None, **settings: object):
        self.spark = spark
        self.outputs = Outputs(spark, output_dir)
        requested_json = json.dumps(settings, default=str, sort_keys=True)
        stored_json = (
            self.shared(
                "settings", lambda: create_single_row_df(spark, settings=requested_json)
            )
            .first()
            .settings
        )
        if stored_json != requested_json:
            raise ValueError(
                f"{self.outputs.root} holds a run with {stored_json}; use a new location for {requested_json}"
            )

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Return an intermediate table shared by several reports, computing it once per run."""
        return self.outputs.table(f"shared/{name}").read_or_create(build)

    def write(
        self, reports: Sequence[Report], total_type: DecimalType = MONEY_TOTAL
    ) -> DataFrame:
        """Write the unfinished reports concurrently, then read all reports back to write the manifest."""

        def write_and_summarize(report: Report) -> DataFrame:
            total = (
                F.zeroifnull(F.sum(F.col(report.control).cast(total_type)))
                if report.control
                else F.lit(0)
            )
            agg_exprs = F.count("*").alias("row_count"), total.cast(total_type).alias(
                "control_total"
            )
            with scratch_scope(self.spark):
                return self._written(report).agg(*agg_exprs)

        summaries = map_concurrently(self.spark, write_and_summarize, reports)
        manifest = union_tagged(
            {report.name: summary for report, summary in zip(reports, summaries)},
            "report",
        )
        return self.outputs.table("manifest").replace(
            manifest.select("report", "row_count", "control_total")
        )

    def _written(self, report: Report) -> DataFrame:
        if not report.csv_schema:
            return self.outputs.table(report.name).read_or_create(report.build)
        export = self.outputs.folder(report.name)
        csv_format = CsvFormat()
        if not export.exists():
            export.publish(lambda folder: csv_format.write(report.build(), folder))
        return csv_format.read(self.spark, export.location(), report.csv_schema)
