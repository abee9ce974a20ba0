"""Resolving table names to DataFrames without reading rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


#: Conditions under which a name leads to nothing. Others, such as missing
#: permission or damaged files, are faults of a table that exists.
NOT_FOUND = {"TABLE_OR_VIEW_NOT_FOUND", "SCHEMA_NOT_FOUND", "CATALOG_NOT_FOUND", "PATH_NOT_FOUND"}


def _leads_nowhere(exc: AnalysisException) -> bool:
    return (exc.getCondition() or "").split(".")[0] in NOT_FOUND


class TableNotFoundError(ValueError):
    """A table name resolves to neither a catalog table nor a file location."""

    def __init__(self, name: str, detail: str = ""):
        super().__init__(f"table {name!r} cannot be resolved" + (f": {detail}" if detail else ""))
        self.name = name


class TableResolver:
    """Turns names into DataFrames: a catalog table or view of that name, else
    ``<root>/<name>.<format>`` or ``<root>/<name>`` under each root folder,
    else the name itself as a path. Only the schema is read."""

    def __init__(self, spark: SparkSession, roots: list[str] | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.roots = list(roots or [])
        self.fmt = fmt

    def _catalog(self, name: str) -> DataFrame | None:
        if "/" in name or not name:
            return None
        quoted = name if "`" in name else ".".join(f"`{part}`" for part in name.split("."))
        try:
            if not self.spark.catalog.tableExists(quoted):
                return None
        except AnalysisException as exc:
            # A name with dots may be a file's, which the catalog cannot parse.
            if not _leads_nowhere(exc) and name.count(".") < 2:
                raise
            return None
        return self.spark.read.table(quoted)

    def _load(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.format(self.fmt).load(path)
        except AnalysisException as exc:
            if _leads_nowhere(exc):
                return None
            raise

    def candidates(self, name: str) -> list[str]:
        paths = []
        for root in self.roots:
            paths.append(os.path.join(root, f"{name}.{self.fmt}"))
            paths.append(os.path.join(root, name))
        if not self.roots:
            paths.append(name)
        return paths

    def read(self, name: str) -> DataFrame:
        if not isinstance(name, str) or not name:
            raise TableNotFoundError(str(name), "empty name")
        df = self._catalog(name)
        if df is not None:
            return df
        for path in self.candidates(name):
            df = self._load(path)
            if df is not None:
                return df
        raise TableNotFoundError(name, "no catalog table and no readable location " + ", ".join(self.candidates(name)))

    def exists(self, name: str) -> bool:
        try:
            self.read(name)
            return True
        except TableNotFoundError:
            return False


def read_pair(resolver: TableResolver, expected: str, actual: str) -> tuple[DataFrame, DataFrame]:
    """Resolve both sides before any row is read; a name that resolves to
    nothing raises :class:`TableNotFoundError` naming it."""
    return resolver.read(expected), resolver.read(actual)


def read_data_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
