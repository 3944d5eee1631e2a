"""A directory of named Parquet tables with atomic replace and append.

Spark's overwrite mode deletes a table before writing the new one, so a failure leaves nothing to read.
Here every load writes to a new subdirectory and is committed by creating an empty marker file next to it:

    <root>/<table>/000001.replace.<label>.<attempt>/part-*.parquet
    <root>/<table>/000001.replace.<label>.<attempt>.done

A table consists of its last committed "replace" and all later "append"s. Nothing is renamed or deleted, so
concurrent reads are safe; `superseded` lists what a retention job may remove. Only one writer per table is supported.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headway import fs

LOAD_MODES = ("replace", "append", "fail")

_LOAD_NAME_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<mode>replace|append)\.(?P<label>[\w-]+)\.[0-9a-f]+"
)
_DONE_MARKER = ".done"
_SCHEMA_FILE = "_schema.json"


class TableExistsError(RuntimeError):
    """Raised when a load in "fail" mode targets an existing table."""


class MissingTableError(LookupError):
    """Raised when a table has no committed load."""


class Warehouse(Protocol):
    """Storage interface that jobs use to publish their tables."""

    def load(
        self,
        table: str,
        df: DataFrame,
        mode: str = ...,
        label: str = ...,
        partition_by: Sequence[str] = ...,
    ) -> None: ...

    def read(self, table: str) -> DataFrame: ...

    def last_label(self, table: str) -> str | None: ...


class _Load(NamedTuple):
    number: int
    mode: str
    label: str
    folder: str


def validate_load_mode(mode: str) -> None:
    """Raise ValueError if `mode` is not one of `LOAD_MODES`."""
    if mode not in LOAD_MODES:
        raise ValueError(
            f"unknown load mode {mode!r}; choose from {', '.join(LOAD_MODES)}"
        )


class TableStore:
    """Reads and writes the tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def load(
        self,
        table: str,
        df: DataFrame,
        mode: str = "replace",
        label: str = "manual",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write `df` to a table: "replace" it, "append" to it, or "fail" if it exists.

        `label` identifies the source of the rows, so a restarted writer can detect a load it already committed.
        """
        validate_load_mode(mode)
        if mode == "fail" and self.exists(table):
            raise TableExistsError(f"table {table} already exists in {self.root}")
        is_append = mode == "append" and self.exists(table)
        if is_append:
            df = self._match_columns(table, df)

        def write_parquet(path: str) -> None:
            df.write.partitionBy(*partition_by).parquet(path)
            fs.write_text(self.spark, f"{path}/{_SCHEMA_FILE}", df.schema.json())

        self._commit(table, write_parquet, "append" if is_append else "replace", label)

    def save(
        self,
        name: str,
        write_fn: Callable[[str], None],
        label: str = "manual",
        append: bool = False,
    ) -> None:
        """Replace, or `append` to, an artifact other than a plain Parquet table, such as a CSV export or a model.

        `write_fn` is called with the path of a directory that does not exist yet.
        """
        self._commit(
            name,
            write_fn,
            "append" if append and self.exists(name) else "replace",
            label,
        )

    def read(self, table: str) -> DataFrame:
        """Return the current snapshot of a table. Later loads do not change the result."""
        load_dirs = self.folders(table)
        schema = StructType.fromJson(
            json.loads(fs.read_text(self.spark, f"{load_dirs[0]}/{_SCHEMA_FILE}"))
        )
        reader = self.spark.read.schema(schema).option(
            "ignoreInvalidPartitionPaths", True
        )
        df = reader.parquet(*load_dirs)
        return df if df.columns == schema.names else df.select(*schema.names)

    def folders(self, name: str) -> list[str]:
        """Return the directories in a table's current snapshot, oldest first."""
        loads = self._loads(name)
        if not loads:
            raise MissingTableError(f"there is no finished table {name} in {self.root}")
        last_replace_idx = max(
            i for i, load in enumerate(loads) if load.mode == "replace"
        )
        return [load.folder for load in loads[last_replace_idx:]]

    def superseded(self, name: str) -> list[str]:
        """Return the directories of replaced loads and of uncommitted attempts superseded by a later load."""
        active_dirs = self.folders(name)
        latest_number = self._loads(name)[-1].number
        attempts = (
            self._parse(name, entry)
            for entry in self._entries(name)
            if not entry.endswith(_DONE_MARKER)
        )
        return [
            load.folder
            for load in sorted(attempts)
            if load.number <= latest_number and load.folder not in active_dirs
        ]

    def tables(self) -> list[str]:
        """Return the names of all tables with a committed load."""
        return sorted(
            name for name in fs.list_names(self.spark, self.root) if self.exists(name)
        )

    def exists(self, name: str) -> bool:
        """Return whether a table has a committed load."""
        return self.last_label(name) is not None

    def last_label(self, table: str) -> str | None:
        """Return the label of the latest committed load, or None if there is none."""
        loads = self._loads(table)
        return loads[-1].label if loads else None

    def _entries(self, name: str) -> list[str]:
        return [
            entry
            for entry in fs.list_names(self.spark, f"{self.root}/{name}")
            if _LOAD_NAME_PATTERN.match(entry)
        ]

    def _parse(self, name: str, entry: str) -> _Load:
        match = _LOAD_NAME_PATTERN.match(entry)
        return _Load(
            int(match["number"]),
            match["mode"],
            match["label"],
            f"{self.root}/{name}/{match[0]}",
        )

    def _loads(self, name: str) -> list[_Load]:
        return sorted(
            self._parse(name, entry)
            for entry in self._entries(name)
            if entry.endswith(_DONE_MARKER)
        )

    def _match_columns(self, table: str, df: DataFrame) -> DataFrame:
        table_dtypes = self.read(table).dtypes
        if sorted(table_dtypes) != sorted(df.dtypes):
            raise ValueError(
                f"cannot append to {table}: they differ in {sorted(set(table_dtypes) ^ set(df.dtypes))}"
            )
        return df.select(*(name for name, _ in table_dtypes))

    def _commit(
        self, name: str, write_fn: Callable[[str], None], mode: str, label: str
    ) -> None:
        for identifier in (name, label):
            if not re.fullmatch(r"[A-Za-z0-9][\w-]*", identifier):
                raise ValueError(
                    f"{identifier!r} may hold only letters, digits, hyphens and underscores"
                )
        load_number = 1 + max((load.number for load in self._loads(name)), default=0)
        load_dir = f"{self.root}/{name}/{load_number:06d}.{mode}.{label}.{uuid.uuid4().hex[:8]}"
        write_fn(load_dir)
        fs.write_text(self.spark, load_dir + _DONE_MARKER, "")
