"""Staging source tables: CSV files with a header, and Parquet snapshots.

CSV holds flat tables; the list columns of a nested table become files of child
rows of their own, which name their parent row and their place in its list. Text survives a round trip
with quotes, embedded newlines, tabs, edge spaces and the text ``NA``
because the writer quotes and escapes with ``"`` and keeps white space, and
the reader reads multi-line records. Timestamps are written with
microseconds. Empty text comes back as null, which is the one loss CSV
imposes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ocelot.functions.columns import parse_time
from ocelot.operators.changes import revised_entities
from ocelot.schemas import ARCHIVE_REQUIRED, DISCOVERED_TABLES, SOURCE_SCHEMAS
from ocelot.session import TEXT_STORED_AS, written
from ocelot.sinks.runs import commit_run, commit_tables, new_run, write_table
from ocelot.sources.tables import P2PTables, check_schema

CSV_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Options shared by the CSV writer and reader; a mismatch would split records.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": CSV_TS_FORMAT,
    "timestampFormat": CSV_TS_FORMAT,
}
# A file with line breaks in its text is read by one task, so files are kept to this many rows.
CSV_FILE_ROWS = 1_000_000
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "maxRecordsPerFile": str(CSV_FILE_ROWS)}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
                    "ignoreTrailingWhiteSpace": "false", "inferSchema": "false"}

# The source tables without list columns, which CSV can hold.
FLAT_TABLES = ("po_headers", "po_header_archive", "po_action_history", "po_distributions",
               "po_distribution_archive", "rcv_transactions", "ap_holds", "ap_approvals", "ap_invoice_payments")


def stage_table(df: DataFrame, path: str) -> int:
    """Write a flat table as CSV files with a header row; returns the rows, counted as they are written."""
    bad = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    if bad:
        raise ValueError(f"CSV cannot hold nested columns {bad}")
    counted = Observation()
    observed = df.observe(counted, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").option("compression", TEXT_STORED_AS).options(**CSV_WRITE_OPTIONS).csv(path)
    return counted.get.get("rows", 0)


def read_staged(spark: SparkSession, path: str, schema: T.StructType, keep_others: bool = False) -> DataFrame:
    """Read a staged CSV table, matching columns by header name and casting to ``schema``.

    A CSV schema would bind by position, so the files are read as text and
    each declared column is taken by name. Columns the header lacks raise;
    further ones are dropped, or with ``keep_others`` kept as text.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(parse_time(c).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    others = [F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()] if keep_others else []
    return raw.select(*cols, *others)


def _is_list(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.ArrayType)


def _child_schema(field: T.StructField) -> T.StructType:
    # The columns of a list's child rows: the element's fields, or its value.
    element = field.dataType.elementType
    return element if isinstance(element, T.StructType) else T.StructType([T.StructField("value", element)])


def flat_parts(df: DataFrame, name: str) -> dict[str, DataFrame]:
    """A nested table as flat ones: the table itself, and ``<name>.<column>`` for each list column at any depth.

    ``df`` has a unique text column ``row_id``. In place of a list, a row holds its length (null for a null list); the
    elements are child rows with parent_id, position and a row_id of their own.
    """
    lists = [f for f in df.schema.fields if _is_list(f)]
    sizes = {f.name: F.when(F.col(f.name).isNotNull(), F.size(f.name)).alias(f.name) for f in lists}
    parts = {name: df.select(*[sizes.get(c, F.col(c)) for c in df.columns])}
    for f in lists:
        child = df.select(F.col("row_id").alias("parent_id"), F.posexplode(f.name).alias("position", "value"))
        fields = [F.col("value")[c].alias(c) for c in f.dataType.elementType.fieldNames()] if isinstance(f.dataType.elementType, T.StructType) else [F.col("value")]
        child = child.select(F.concat_ws(".", "parent_id", "position").alias("row_id"), "parent_id", "position", *fields)
        parts |= flat_parts(child, f"{name}.{f.name}")
    return parts


def read_nested(spark: SparkSession, folder: str, name: str, schema: T.StructType, keys: tuple[str, ...] = ("row_id string",)) -> DataFrame:
    """A table staged by :func:`flat_parts`, with its lists put together again in their order, and the columns ``keys``."""
    ids = T.StructType([f for k in keys for f in T.StructType.fromDDL(k).fields])
    flat = T.StructType([*ids.fields, *[T.StructField(f.name, T.LongType()) if _is_list(f) else f for f in schema.fields]])
    df = read_staged(spark, f"{folder}/{name}", flat)
    for f in filter(_is_list, schema.fields):
        columns = _child_schema(f)
        child = read_nested(spark, folder, f"{name}.{f.name}", columns, ("row_id string", "parent_id string", "position int"))
        element = F.struct(*columns.fieldNames()) if isinstance(f.dataType.elementType, T.StructType) else F.col("value")
        gathered = child.groupBy(F.col("parent_id").alias("row_id")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("position", element.alias("element")))), lambda x: x["element"]).alias("_elements"))
        elements = F.coalesce("_elements", F.array().cast(f.dataType))
        df = df.join(gathered, "row_id", "left").withColumn(f.name, F.when(F.col(f.name).isNotNull(), elements)).drop("_elements")
    return df.select(*ids.fieldNames(), *schema.fieldNames())


def stage_csv(t: P2PTables, dest: str, tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> str:
    """Stage source tables, nested ones included, as CSV files in a new run folder of ``dest``; returns the folder."""
    run = new_run(dest)
    staged = []
    for name in tables:
        df = t[name]
        if any(map(_is_list, df.schema.fields)):
            # Row numbers are drawn once and stored, so that parents and children agree on them.
            df = written(df.withColumn("row_id", F.monotonically_increasing_id().cast("string")))
        for part, flat in flat_parts(df, name).items():
            staged.append((part, stage_table(flat, f"{run}/{part}")))
    commit_tables(t.spark, run, staged)
    return run


def load_csv(spark: SparkSession, run: str, tables: tuple[str, ...] = tuple(SOURCE_SCHEMAS)) -> P2PTables:
    """The source tables staged by :func:`stage_csv`, in their declared types; further archive columns stay text."""
    frames = {}
    for name in tables:
        schema = SOURCE_SCHEMAS[name]
        nested = any(map(_is_list, schema.fields))
        # the lists are put together once, however often the table is read
        frames[name] = written(read_nested(spark, run, name, schema).drop("row_id")) if nested else read_staged(spark, f"{run}/{name}", schema, name in DISCOVERED_TABLES)
    return P2PTables(spark, frames)


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Replace empty strings by null: what a CSV round trip does to text."""
    return df.select(*[
        F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def reload_counts(src: DataFrame, path: str) -> tuple[int, int]:
    """Rows of a staged table, and those of them without an equal row in ``src`` (as bags, empty text as null)."""
    back = read_staged(src.sparkSession, path, src.schema)
    return back.count(), back.exceptAll(empty_text_as_null(src)).count()


def stage_and_reload(t: P2PTables, dest: str, tables: tuple[str, ...] = FLAT_TABLES) -> DataFrame:
    """Stage flat tables as CSV under a new run folder of ``dest`` and read them back.

    Returns one row per table: rows_written, rows_read and rows_differing
    (read rows without an equal source row, as bags, empty text as null).
    """
    spark = t.spark
    run = new_run(dest)
    results = []
    for name in tables:
        src = t[name]
        path = f"{run}/{name}"
        results.append((name, stage_table(src, path), *reload_counts(src, path)))
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_read bigint, rows_differing bigint")


def without_null_elements(ids: str) -> F.Column:
    """An id list without its null elements, order kept."""
    return F.filter(F.col(ids), lambda x: x.isNotNull())


def extract_snapshot(t: P2PTables, dest: str, others: tuple[str, ...] = ()) -> str:
    """Stage the log's twelve source tables, and ``others``, as Parquet in a new run folder of ``dest``.

    The files of all tables are listed before the first is written, and each
    table is read once: an archive is first copied whole, to
    ``<archive>_unfiltered`` in the run folder. The two archives keep only entities with a
    revision numbered 1 or more (all their revisions and every column the
    source has); payment distribution lists lose their null elements. Other
    tables are staged as they are, repeats included, after a schema check.
    Returns the committed run folder.
    """
    spark = t.spark
    run = new_run(dest)
    frames = {name: check_schema(t[name], name) for name in [*SOURCE_SCHEMAS, *others]}
    for name, df in frames.items():
        if name in ARCHIVE_REQUIRED:
            whole = spark.read.parquet(write_table(df, run, f"{name}_unfiltered"))
            df = revised_entities(whole, ARCHIVE_REQUIRED[name][0])
        elif name == "ap_payments":
            df = df.withColumn("invoice_payment_ids", without_null_elements("invoice_payment_ids"))
        write_table(df, run, name)
    commit_run(spark, run, list(frames))
    return run


def snapshot_counts(spark: SparkSession, run: str) -> DataFrame:
    """Rows per staged table of a snapshot run, from its manifest."""
    return spark.read.json(f"{run}/_manifest").select("table_name", F.col("rows").cast("bigint"))


def discover_columns(df: DataFrame, table_name: str) -> DataFrame:
    """The column list of a table as a frame: table_name, column_name, data_type, position (from 1)."""
    rows = [(table_name, f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "table_name string, column_name string, data_type string, position bigint")
