"""A warehouse backed by a relational database. The JDBC driver JAR must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from headway.sources.store import TableExistsError, validate_load_mode

_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


@dataclass(frozen=True)
class JdbcWarehouse:
    """Loads tables using batched inserts over at most `connections` parallel connections.

    Each connection commits independently, so a failed load can leave a partial write. Jobs therefore
    always overwrite their tables in this warehouse, and never assume that a previous load completed.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 35_000
    connections: int = 16

    def load(
        self,
        table: str,
        df: DataFrame,
        mode: str = "replace",
        label: str = "manual",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write `df` to a table in "replace", "append" or "fail" (if it exists) mode. `partition_by` is ignored."""
        validate_load_mode(mode)
        write_options = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
        }
        try:
            df.write.jdbc(
                self.url, table, _SAVE_MODES[mode], {**self.properties, **write_options}
            )
        except AnalysisException as error:
            if mode == "fail" and "already exists" in str(error):
                raise TableExistsError(f"table {table} already exists") from error
            raise

    def read(self, table: str, partition_col: str | None = None) -> DataFrame:
        """Read a table, in parallel ranges of `partition_col` (an integer, date or timestamp column) if given."""
        properties = {
            **self.properties,
            "preferTimestampNTZ": "true",
            "fetchsize": str(self.batch_size),
        }
        if partition_col:
            bounds_query = f"(SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}) extent"
            lower_bound, upper_bound = self.spark.read.jdbc(
                self.url, bounds_query, properties=properties
            ).first()
            if lower_bound is not None:
                properties |= {
                    "partitionColumn": partition_col,
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                    "numPartitions": str(self.connections),
                }
        return self.spark.read.jdbc(self.url, table, properties=properties)

    def last_label(self, table: str) -> None:
        """Return None, since the database does not store load labels."""
        return None
