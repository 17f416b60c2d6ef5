"""Writing merged tables to a relational database over JDBC and reading them back.

Column types are given explicitly (``createTableColumnTypes``) from the
declared model, with ids widened to 64 bits, so the database table matches
the declared schema instead of Spark's defaults.  Each Spark partition
writes through its own connection in batches of ``batch_size`` rows; the
write is not one transaction, so a failed run is repeated with
``mode="overwrite"``, which replaces the table.  Credentials are arguments,
never read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qamerge.model import TABLES

SQL_TYPES = {"serial": "BIGINT", "integer": "INTEGER", "smallint": "SMALLINT", "boolean": "BOOLEAN",
             "timestamp": "TIMESTAMP", "date": "DATE", "uuid": "VARCHAR(36)", "text": "CLOB", "varchar": "CLOB"}


def column_types(table_key: str, text_type: str = "CLOB") -> str:
    """``createTableColumnTypes`` for a merged table: declared types, ids as BIGINT."""
    parts = []
    for c in TABLES[table_key].columns:
        if c.sql_type.startswith("varchar("):
            sql = c.sql_type.upper()
        elif c.sql_type in ("text", "varchar"):
            sql = text_type
        elif c.spark_type().simpleString() == "bigint":
            sql = "BIGINT"
        else:
            sql = SQL_TYPES[c.sql_type]
        parts.append(f"{c.lower} {sql}")
    return ", ".join(parts)


def write_table(df: DataFrame, url: str, table_key: str, user: str | None = None, password: str | None = None,
                driver: str | None = None, batch_size: int = 10_000, mode: str = "overwrite",
                text_type: str = "CLOB") -> None:
    """Write one merged table to ``url`` with its declared column types."""
    props = {"createTableColumnTypes": column_types(table_key, text_type), "batchsize": str(batch_size)}
    if user is not None:
        props["user"] = user
    if password is not None:
        props["password"] = password
    if driver:
        props["driver"] = driver
    df.write.jdbc(url, table_key, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table_key: str, user: str | None = None,
               password: str | None = None, driver: str | None = None, partition_column: str = "id",
               num_partitions: int = 8, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read a table back, split into ``num_partitions`` id ranges when ``bounds`` are known."""
    props = {k: v for k, v in (("user", user), ("password", password), ("driver", driver)) if v is not None}
    if bounds:
        return spark.read.jdbc(url, table_key, column=partition_column, lowerBound=bounds[0],
                               upperBound=bounds[1], numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table_key, properties=props)


def export_tables(tables: dict[str, DataFrame], url: str, **connection) -> dict[str, int]:
    """Write each table and return the row counts read back, for comparison with the source."""
    spark = next(iter(tables.values())).sparkSession
    counts = {}
    for key, df in tables.items():
        write_table(df, url, key, **connection)
        conn = {k: v for k, v in connection.items() if k in ("user", "password", "driver")}
        counts[key] = read_table(spark, url, key, **conn).count()
    return counts
