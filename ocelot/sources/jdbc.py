"""Extracting source tables from a database over JDBC.

Reads are partitioned on a numeric key column when bounds are given, so a
large table is fetched by many tasks in parallel. Filters and column lists
are pushed into the database by Spark. The revised-entity restriction of
the archives is a subquery in ``dbtable`` so that it runs in the database.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ocelot.schemas import ARCHIVE_REQUIRED, SOURCE_SCHEMAS


def _reader(spark: SparkSession, url: str, dbtable: str, props: Mapping[str, str] | None,
            partition: tuple[str, int, int, int] | None):
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    reader = reader.option("preferTimestampNTZ", "true")
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    if partition is not None:
        column, lower, upper, parts = partition
        reader = (reader.option("partitionColumn", column).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(parts)))
    return reader


def scan_table(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
               props: Mapping[str, str] | None = None,
               partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read named columns of a database table (all columns when ``columns`` is None)."""
    df = _reader(spark, url, table, props, partition).load()
    return df.select(*columns) if columns else df


def scan_filtered(spark: SparkSession, url: str, table: str, columns: Sequence[str], not_null: str,
                  props: Mapping[str, str] | None = None,
                  partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read named columns of rows whose ``not_null`` column has a value; the filter runs in the database."""
    return scan_table(spark, url, table, columns, props, partition).where(F.col(not_null).isNotNull())


def scan_discovered(spark: SparkSession, url: str, table: str, key: str, revision: str = "REVISION_NUM",
                    min_revision: int = 1, props: Mapping[str, str] | None = None,
                    partition: tuple[str, int, int, int] | None = None) -> DataFrame:
    """Read every column the catalog reports for an archive, restricted to revised entities.

    The column list comes from the database (JDBC schema resolution). The
    restriction is an aliased subquery in ``dbtable``, which, unlike the
    ``query`` option, combines with a partitioned read.
    """
    sub = (f"(SELECT * FROM {table} WHERE {key} IN "
           f"(SELECT {key} FROM {table} WHERE {revision} >= {int(min_revision)})) revised")
    return _reader(spark, url, sub, props, partition).load()


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename columns to lower case, the staged naming (databases often report upper case)."""
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a database read to the declared schema of ``name`` by column name.

    Archive columns beyond the declared ones are kept with their database types.
    """
    df = lower_case_columns(df)
    declared = {f.name: f.dataType for f in SOURCE_SCHEMAS[name].fields}
    cols = []
    for c in df.columns:
        cols.append(F.col(c).cast(declared[c]).alias(c) if c in declared else F.col(c))
    if name not in ARCHIVE_REQUIRED:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields]
    return df.select(*cols)
