"""Stage checkpointing, so that an interrupted job can resume where it left off."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from headway import __version__, fs
from headway.functions.times import month_partition_name, month_start
from headway.scratch import new_scratch_path
from headway.sources.store import TableStore, Warehouse
from headway.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

RETRIES = 2
# These errors are caused by invalid input or arguments, so a retry would fail the same way.
_NON_RETRYABLE_ERRORS = (ValueError, AnalysisException)


class Job:
    """A resumable job run that writes stages to `<output_dir>/stages` and publishes to `<output_dir>/warehouse`.

    Each output is labelled with a fingerprint of the inputs and settings registered before it. Outputs with a
    matching label are reused, so rerunning a job resumes it, while changed inputs or settings trigger a rebuild.
    Without an `output_dir`, outputs are temporary and last only as long as the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        warehouse: Warehouse | None = None,
        **settings: object,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "job")
        self.stages = TableStore(spark, f"{self.output_dir}/stages")
        self.warehouse = warehouse or TableStore(spark, f"{self.output_dir}/warehouse")
        self._fingerprint = hashlib.sha256(__version__.encode())
        self.depend_on_settings(**settings)

    @property
    def label(self) -> str:
        """The fingerprint of all dependencies registered so far."""
        return self._fingerprint.hexdigest()[:16]

    def depend_on(self, path: str) -> None:
        """Register a file or directory as a dependency, so that changing it invalidates subsequent outputs."""
        self._fingerprint.update(fs.fingerprint_path(self.spark, path).encode())

    def depend_on_settings(self, **settings: object) -> None:
        """Register settings as dependencies, so that changing any of them invalidates subsequent outputs."""
        self._fingerprint.update(repr(sorted(settings.items())).encode())

    def read(self, input_dir: str, table: str) -> DataFrame:
        """Read a raw table and register it as a dependency."""
        df = read_table(self.spark, input_dir, table)
        self.depend_on(table_path(input_dir, table))
        return df

    def read_stage(self, name: str) -> DataFrame:
        """Read a stage that another job wrote to the same output directory and register it as a dependency."""
        self.depend_on(self.stages.folders(name)[-1])
        return self.stages.read(name)

    def has_finished(self, name: str) -> bool:
        """Return whether a stage is up to date with the dependencies registered so far."""
        return self.stages.last_label(name) == self.label

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write the result of `build` as Parquet, unless the stage is up to date, and read it back."""
        self._once(
            self.stages,
            name,
            lambda: self.stages.load(
                name, build(), "replace", self.label, partition_by
            ),
        )
        return self.stages.read(name)

    def save(self, name: str, write: Callable[[str], None]) -> str:
        """Call `write` with a new directory, unless the output is up to date, and return the output path."""
        self._once(self.stages, name, lambda: self.stages.save(name, write, self.label))
        return self.stages.folders(name)[0]

    def publish(
        self, table: str, df: DataFrame, by_month_of: str | None = None
    ) -> DataFrame:
        """Overwrite a warehouse table, unless it is up to date, and read it back with the columns of `df`.

        If `by_month_of` names a date or timestamp column, the table is partitioned by its month (see
        `month_partition_name`) and each file is sorted by it, so that short date-range scans prune most files and
        pages. Each month is written as one file, unless adaptive query execution splits it according to
        `spark.sql.adaptive.advisoryPartitionSizeInBytes`.
        """
        output_df, partition_by = df, (
            [month_partition_name(by_month_of)] if by_month_of else []
        )
        if by_month_of:
            rebalanced = df.withColumn(*partition_by, month_start(by_month_of)).hint(
                "rebalance", *partition_by
            )
            output_df = rebalanced.sortWithinPartitions(*partition_by, by_month_of)
        self._once(
            self.warehouse,
            table,
            lambda: self.warehouse.load(
                table, output_df, "replace", self.label, partition_by
            ),
        )
        return self.warehouse.read(table).drop(*partition_by)

    def _once(self, target: Warehouse, name: str, write: Callable[[], None]) -> None:
        if target.last_label(name) == self.label:
            log.info("%s is already finished", name)
        else:
            with_retries(name, write)


def with_retries(name: str, write: Callable[[], None]) -> None:
    """Call `write`, retrying potentially transient failures. It should not run stages, as nested retries multiply."""
    for retries_left in range(RETRIES, -1, -1):
        try:
            write()
        except Exception as error:
            if not retries_left or isinstance(error, _NON_RETRYABLE_ERRORS):
                raise
            log.warning("writing %s failed; trying again", name, exc_info=True)
        else:
            log.info("wrote %s", name)
            return
