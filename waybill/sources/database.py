"""Read and write relational order tables over JDBC or in a SQLite file."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import ArrayType, DataType, TimestampNTZType

from waybill.functions.json_text import parse_json_array
from waybill.functions.times import Instant, to_utc
from waybill.operators.increments import filter_time_range
from waybill.schemas import LIST_COLUMNS, TEXT, TIME, get_column_types
from waybill.sources.sqlite import SqliteTable

JDBC_BATCH_SIZE = 10_000
# Database timestamps have no time zone. Reading them as TimestampType would apply the JVM's zone.
TIMESTAMP_NTZ = TimestampNTZType()


def _cast_columns_by_type(
    df: DataFrame, from_type: DataType, to_type: DataType
) -> DataFrame:
    columns = [
        name
        for name, dtype in get_column_types(df.schema).items()
        if dtype == from_type
    ]
    return df.withColumns({name: col(f"`{name}`").cast(to_type) for name in columns})


@dataclass(frozen=True)
class DatabaseTable:
    """A table and its connection settings. ``options`` are Spark JDBC options, such as ``user``.

    ``url`` is either a JDBC URL or ``sqlite:<path>`` for an embedded SQLite database.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def sqlite(self) -> SqliteTable | None:
        """The SQLite table, or None if the URL does not use the ``sqlite`` scheme."""
        scheme, _, path = self.url.partition(":")
        return SqliteTable(path, self.name) if scheme == "sqlite" else None

    def reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": JDBC_BATCH_SIZE, **self.options}
        return spark.read.format("jdbc").options(preferTimestampNTZ=True, **options)

    def append(self, df: DataFrame, lists_as_json: bool = False) -> None:
        """Append rows, creating the table if it does not exist.

        Set ``lists_as_json`` for databases that do not support array types.
        """
        if lists_as_json:
            array_columns = [
                f.name for f in df.schema if isinstance(f.dataType, ArrayType)
            ]
            df = df.withColumns({name: to_json(name) for name in array_columns})
        df = _cast_columns_by_type(df, TIME, TIMESTAMP_NTZ)
        if self.sqlite:
            self.sqlite.append(df)
        else:
            options = {"url": self.url, "batchsize": JDBC_BATCH_SIZE, **self.options}
            df.write.format("jdbc").mode("append").options(
                **options, dbtable=self.name
            ).save()


def _format_jdbc_timestamp(value: Instant) -> str:
    """Format a timestamp in JDBC escape syntax, which is portable across databases."""
    return f"{{ts '{to_utc(value):%Y-%m-%d %H:%M:%S.%f}'}}"


def _build_range_predicate(clock: str, since: Instant, until: Instant | None) -> str:
    predicate = f'"{clock}" > {_format_jdbc_timestamp(since)}'
    return (
        predicate
        if until is None
        else f'{predicate} AND "{clock}" <= {_format_jdbc_timestamp(until)}'
    )


def _fetch_column_bounds(
    spark: SparkSession, table: DatabaseTable, column: str, predicate: str
) -> tuple:
    """Query the database for a column's minimum and maximum among rows matching ``predicate``."""
    bounds_query = (
        f'SELECT MIN("{column}") AS low, MAX("{column}") AS high FROM {table.name}'
    )
    return (
        table.reader(spark).load(query=f"{bounds_query} WHERE {predicate}").collect()[0]
    )


def _parse_json_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the given columns into arrays if they were stored as JSON strings."""
    dtypes = get_column_types(df.schema)
    return df.withColumns(
        {name: parse_json_array(name) for name in columns if dtypes.get(name) == TEXT}
    )


def read_jdbc_log(
    spark: SparkSession,
    table: DatabaseTable,
    since: Instant,
    until: Instant,
    connections: int = 8,
) -> DataFrame:
    """Read log rows with ``since < log_time <= until``, using one partition per connection."""
    if table.sqlite:
        df = table.sqlite.read_range(spark, "log_time", since, until, connections)
    else:
        low, high = _fetch_column_bounds(
            spark, table, "log_time", _build_range_predicate("log_time", since, until)
        )
        boundaries = (
            [low + (high - low) * i / connections for i in range(1, connections)]
            if low
            else []
        )
        predicates = [
            _build_range_predicate("log_time", *bounds)
            for bounds in pairwise([since, *boundaries, until])
        ]
        df = table.reader(spark).jdbc(table.url, table.name, predicates=predicates)
    return _parse_json_arrays(
        _cast_columns_by_type(df, TIMESTAMP_NTZ, TIME), *LIST_COLUMNS
    )


def read_jdbc_increment(
    spark: SparkSession,
    table: DatabaseTable,
    since: Instant,
    until: Instant | None = None,
    clock: str = "load_timestamp",
    partition_col: str = "id",
    connections: int = 8,
) -> DataFrame:
    """Read all columns of the rows with ``since < clock <= until`` over parallel connections.

    The time filter is pushed down to the database, which also reports the bounds of
    ``partition_col`` for the matching rows. Partitioning on this sequential ID avoids skew even
    when most rows share a load timestamp. SQLite uses the table's rowid instead.
    """
    if table.sqlite:
        df = table.sqlite.read_range(spark, clock, since, until, connections)
    else:
        low, high = _fetch_column_bounds(
            spark, table, partition_col, _build_range_predicate(clock, since, until)
        )
        reader = table.reader(spark).option("dbtable", table.name)
        if low is not None:
            reader = reader.options(
                partitionColumn=partition_col,
                lowerBound=low,
                upperBound=high,
                numPartitions=connections,
            )
        df = reader.load()
    df = filter_time_range(
        _cast_columns_by_type(df, TIMESTAMP_NTZ, TIME), since, until, clock
    )
    return _parse_json_arrays(df, "product_id")
