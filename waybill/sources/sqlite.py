"""SQLite tables accessed directly from Spark tasks, with no database server required.

All executors must see the file at the same path, on a mounted file system that supports locking.
"""

import sqlite3
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    FractionalType,
    ShortType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from waybill.functions.times import EPOCH, Instant, to_microseconds, to_utc
from waybill.llm.tasks import Batches, Columns, reduce_slices, map_slices
from waybill.schemas import DOUBLE, INT, LONG, TEXT, build_schema

ROWS_PER_FETCH = 2_000
LOCK_WAIT_SECONDS = 3_600

# SQLite has no timestamp type, so timestamps are stored as microseconds since the Unix epoch.
_TIMESTAMP_MICROS = "TIMESTAMP_MICROS"
# Stored as text, with a declared type such as "TEXT DECIMAL(12,4)". SQLite's numeric types would
# round high-precision decimals and convert NaN to null.
_TYPES_STORED_AS_TEXT = (FractionalType, DateType, BooleanType)
_SQLITE_TO_SPARK_TYPES = {
    _TIMESTAMP_MICROS: TimestampNTZType(),
    "TINYINT": ByteType(),
    "SMALLINT": ShortType(),
    "INT": INT,
    "BLOB": BinaryType(),
    **dict.fromkeys(("BIGINT", "INTEGER"), LONG),
    **dict.fromkeys(("TEXT", "VARCHAR", "CHAR", "CLOB"), TEXT),
    **dict.fromkeys(("REAL", "DOUBLE", "FLOAT"), DOUBLE),
}


def _quote_identifier(name: str) -> str:
    """Quote an identifier with backticks for SQLite or Spark.

    SQLite would treat an unknown double-quoted identifier as a string literal.
    """
    return "`" + name.replace("`", "``") + "`"


def _to_sqlite_type(data_type: DataType) -> str:
    if isinstance(data_type, _TYPES_STORED_AS_TEXT):
        return f"TEXT {data_type.simpleString().upper()}"
    for sqlite_type, spark_type in _SQLITE_TO_SPARK_TYPES.items():
        if data_type == spark_type:
            return sqlite_type
    raise TypeError(f"cannot store {data_type.simpleString()} in SQLite")


def _to_spark_type(sqlite_type: str) -> DataType:
    if sqlite_type.startswith("TEXT "):
        return DataType.fromDDL(sqlite_type.removeprefix("TEXT "))
    if spark_type := _SQLITE_TO_SPARK_TYPES.get(sqlite_type.partition("(")[0].strip()):
        return spark_type
    raise TypeError(f"cannot read a SQLite column of type {sqlite_type!r}")


def _to_arrow_type(sqlite_type: str) -> pa.DataType:
    """Return the Arrow type used to transfer a column's values to and from SQLite."""
    if sqlite_type.startswith("TEXT"):
        return pa.string()
    return (
        pa.int64()
        if sqlite_type == _TIMESTAMP_MICROS
        else to_arrow_type(_to_spark_type(sqlite_type))
    )


@dataclass(frozen=True)
class SqliteTable:
    """A SQLite table that supports concurrent reads and serialized appends across processes."""

    path: str
    name: str

    @property
    def _table(self) -> str:
        return f"main.{_quote_identifier(self.name)}"

    def _connect(self) -> AbstractContextManager[sqlite3.Connection]:
        return closing(sqlite3.connect(self.path, timeout=LOCK_WAIT_SECONDS))

    def _execute(self, statement: str) -> list[tuple]:
        with self._connect() as conn:
            return conn.execute(statement).fetchall()

    def _columns(self) -> dict[str, str]:
        """Return a mapping of column names to declared SQLite types."""
        columns = self._execute(f"PRAGMA table_xinfo({_quote_identifier(self.name)})")
        if not columns:
            raise LookupError(f"{self.path} has no table {self.name}")
        return {name: sqlite_type.upper() for _, name, sqlite_type, *_ in columns}

    def append(self, df: DataFrame) -> None:
        """Insert rows, creating the table if it does not exist. Each task's insert is atomic.

        SQLite allows one writer at a time, so tasks stage rows in temporary tables in parallel
        and hold the write lock only while copying them into the target table.
        """
        columns_ddl = ", ".join(
            f"{_quote_identifier(f.name)} {_to_sqlite_type(f.dataType)}"
            for f in df.schema
        )
        self._execute(f"CREATE TABLE IF NOT EXISTS {self._table} ({columns_ddl})")
        sqlite_types = self._columns()
        df = df.to(
            build_schema(
                **{name: _to_spark_type(sqlite_types[name]) for name in df.columns}
            )
        )
        arrow_types = [_to_arrow_type(sqlite_types[name]) for name in df.columns]
        column_list = ", ".join(map(_quote_identifier, df.columns))
        placeholders = ", ".join("?" * len(arrow_types))

        def insert_batches(batches: Batches) -> Columns:
            with self._connect() as conn:
                conn.execute(f"CREATE TABLE temp.new_rows ({column_list})")
                for batch in batches:
                    typed_columns = zip(batch.columns, arrow_types, strict=True)
                    values = zip(
                        *(c.cast(dtype).to_pylist() for c, dtype in typed_columns),
                        strict=True,
                    )
                    conn.executemany(
                        f"INSERT INTO temp.new_rows VALUES ({placeholders})", values
                    )
                    conn.commit()
                if inserted_count := conn.total_changes:
                    copy_sql = f"INSERT INTO {self._table} ({column_list}) SELECT * FROM temp.new_rows"
                    conn.executescript(f"BEGIN IMMEDIATE; {copy_sql}; COMMIT")
            return [[inserted_count]]

        # Use positional column names, since a dotted name would be parsed as a nested field path.
        positional_df = df.toDF(*(f"c{i}" for i in range(len(arrow_types))))
        reduce_slices(positional_df, insert_batches, "inserted long").collect()

    def _select(
        self,
        spark: SparkSession,
        select_list: str,
        schema: StructType,
        predicate: str,
        rowid_bounds: Sequence[int],
        num_partitions: int,
    ) -> DataFrame:
        """Split a rowid range into equal partitions and run the SELECT in one task for each."""
        statement = f"SELECT {select_list} FROM {self._table} WHERE _rowid_ BETWEEN ? AND ? AND {predicate}"
        min_rowid = rowid_bounds[0]
        range_size = rowid_bounds[1] - rowid_bounds[0] + 1
        arrow_types = to_arrow_schema(schema).types

        def fetch_rows(batches: Batches) -> Iterator[list[tuple]]:
            for partition_id in (
                i for batch in batches for i in batch["id"].to_pylist()
            ):
                start, end = (
                    min_rowid + range_size * i // num_partitions
                    for i in (partition_id, partition_id + 1)
                )
                with self._connect() as conn:
                    cursor = conn.execute(statement, (start, end - 1))
                    while rows := cursor.fetchmany(ROWS_PER_FETCH):
                        yield rows

        def to_arrow_columns(rows: list[tuple]) -> Columns:
            typed_columns = zip(zip(*rows, strict=True), arrow_types, strict=True)
            return [pa.array(values).cast(dtype) for values, dtype in typed_columns]

        ddl = ", ".join(
            f"{_quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
        )
        return map_slices(
            spark.range(0, num_partitions, 1, num_partitions),
            to_arrow_columns,
            ddl,
            fetch_rows,
        )

    def span(
        self,
        spark: SparkSession,
        column: str,
        predicate: str = "TRUE",
        num_partitions: int = 8,
    ) -> tuple[int, int]:
        """Return an integer column's (min, max) over matching rows, or (0, 0) if there are none."""
        bound_queries = (
            f"SELECT {agg}(_rowid_) FROM {self._table}" for agg in ("MIN", "MAX")
        )
        rowid_bounds = [self._execute(query)[0][0] or 0 for query in bound_queries]
        select_list = (
            f"MIN({_quote_identifier(column)}), MAX({_quote_identifier(column)})"
        )
        schema = build_schema(low=LONG, high=LONG)
        partition_bounds = self._select(
            spark, select_list, schema, predicate, rowid_bounds, num_partitions
        ).collect()
        values = [
            value for row in partition_bounds for value in row if value is not None
        ]
        return min(values, default=0), max(values, default=0)

    def read_range(
        self,
        spark: SparkSession,
        timestamp_col: str,
        since: Instant,
        until: Instant | None,
        num_partitions: int,
    ) -> DataFrame:
        """Read rows with ``since < timestamp_col <= until``, pushing the filter down to SQLite.

        The read is partitioned by rowid, which is SQLite's storage order, so each connection
        scans only its own part of the file.
        """
        sqlite_types = self._columns()
        if sqlite_types.get(timestamp_col) != _TIMESTAMP_MICROS:
            raise TypeError(
                f"{self.name} has no column {timestamp_col} of type {_TIMESTAMP_MICROS}"
            )
        predicate = " AND ".join(
            f"{_quote_identifier(timestamp_col)} {op} {to_microseconds(to_utc(bound) - EPOCH)}"
            for op, bound in ((">", since), ("<=", until))
            if bound is not None
        )
        rowid_bounds = self.span(spark, "_rowid_", predicate, num_partitions)
        schema = build_schema(
            **{name: _to_spark_type(dtype) for name, dtype in sqlite_types.items()}
        )
        select_list = ", ".join(map(_quote_identifier, sqlite_types))
        return self._select(
            spark, select_list, schema, predicate, rowid_bounds, num_partitions
        )
