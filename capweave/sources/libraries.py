"""Libraries: names for folders of tables, so that a table goes by ``library.table``."""

from __future__ import annotations

import re
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from capweave.functions.columns import quoted, sql_text
from capweave.sources.imports import date_column
from capweave.sources.schemas import require_columns
from capweave.sources.scratch import create_scratch_folder
from capweave.sources.sql import names_in, run_query
from capweave.sources.tables import find_table, read_table, table_names

# All sessions of an application share one catalog.
_CATALOG_LOCK = threading.Lock()


class UnknownTableError(LookupError):
    """Raised when a library or table does not exist."""


class Libraries:
    """A registry of named table folders. As in SQL, library and table names are case-insensitive."""

    def __init__(self, spark: SparkSession, folders: Mapping[str, str]) -> None:
        self.spark = spark
        self.folders = {name.lower(): str(folders[name]) for name in folders}
        names_are_valid = all(re.fullmatch(r"\w+", name, re.ASCII) for name in folders)
        if not names_are_valid or len(self.folders) < len(folders):
            raise ValueError(
                f"libraries need distinct names of letters and digits: {[*folders]}"
            )

    def table_names(self, library: str) -> list[str]:
        """List the table names in a library."""
        if library.lower() not in self.folders:
            known_libraries = ", ".join(self.folders)
            raise UnknownTableError(
                f"unknown library {library!r}; choose from {known_libraries}"
            )
        return table_names(self.spark, self.folders[library.lower()])

    def table(
        self, name: str, columns: Sequence[str] = (), limit: int | None = None
    ) -> DataFrame:
        """Read ``library.table``: all or the chosen columns, of all or any ``limit`` rows.

        Only those columns are read, and each task stops reading at the limit.
        """
        df = require_columns(read_table(self.spark, *self._find(name)), columns, name)
        return _apply_limit(df.select(*map(quoted, columns or df.columns)), limit)

    def query(
        self,
        query: str,
        params: Mapping[str, Any] | None = None,
        date_columns: Sequence[str] = (),
        limit: int | None = None,
    ) -> DataFrame:
        """Run a read-only, parameterised query over the libraries using ``sql.run_query``.

        Spark resolves the table names, so aliases, literals and comments that resemble one are
        safe. The result's ``date_columns`` are converted to dates.
        """
        try:
            with self._namespaces(names_in(query)):
                df = run_query(self.spark, query, {}, params)
        except AnalysisException as exc:
            if exc.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                self._find(exc.getMessageParameters()["relationName"].replace("`", ""))
            raise
        for name in date_columns:
            df = df.withColumn(name, date_column(df, quoted(name)))
        return _apply_limit(df, limit)

    def _find(self, name: str) -> tuple[str, str]:
        """The folder of ``library.table``, and the table's name as it is spelled there."""
        library, _, table = name.rpartition(".")
        if not library:
            raise UnknownTableError(f"unknown table {name!r}; name it as library.table")
        known_tables = {
            table_name.lower(): table_name for table_name in self.table_names(library)
        }
        if table.lower() not in known_tables:
            raise UnknownTableError(
                f"unknown table {name!r}; {library} has {', '.join(known_tables)}"
            )
        return self.folders[library.lower()], known_tables[table.lower()]

    @contextmanager
    def _namespaces(self, referenced_names: set[str]) -> Iterator[None]:
        """Register the referenced libraries and tables in the catalog while a query is analysed.

        The tables are external and each namespace is located in a new scratch folder, so dropping
        them never affects a library's files. An existing namespace is rejected rather than reused.
        """
        spark = self.spark
        with _CATALOG_LOCK, ExitStack() as cleanup:
            for library in referenced_names.intersection(self.folders):
                namespace, folder = quoted(library), self.folders[library]
                if spark.catalog.databaseExists(namespace):
                    raise ValueError(
                        f"the catalog has a database {library!r}; rename the library"
                    )
                spark.sql(
                    f"CREATE DATABASE {namespace} LOCATION {sql_text(create_scratch_folder(spark))}"
                )
                cleanup.callback(spark.sql, f"DROP DATABASE {namespace}")
                for table in self.table_names(library):
                    if table.lower() in referenced_names:
                        qualified_name = f"{namespace}.{quoted(table)}"
                        schema = read_table(spark, folder, table).schema
                        find_table(spark, folder, table).declare(
                            spark, qualified_name, schema
                        )
                        cleanup.callback(spark.sql, f"DROP TABLE {qualified_name}")
            yield


def _apply_limit(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.limit(limit)
