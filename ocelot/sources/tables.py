"""Reading the procure-to-pay source tables and checking their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ocelot.sinks.runs import MANIFEST, latest_run, run_tables
from ocelot.schemas import DISCOVERED_TABLES, EXTRA_SCHEMAS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    """Location of a staged table under ``base``: ``<base>/<name>.<fmt>``."""
    return f"{base.rstrip('/')}/{name}.{fmt}"


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    # Nullability is not part of a staged table's declared schema.
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields)
        )
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return a == b


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Check that ``df`` has the declared columns of source table ``name`` with their types.

    The revision archives may carry extra columns (their column list comes
    from the source catalog); every other table must match exactly.
    Returns ``df`` unchanged, or raises :class:`SchemaMismatch`.
    """
    declared = (SOURCE_SCHEMAS | EXTRA_SCHEMAS)[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif not _same_type(actual[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, declared {field.dataType.simpleString()}"
            )
    if name not in DISCOVERED_TABLES:
        extra = sorted(set(actual) - set(declared.fieldNames()))
        problems += [f"undeclared column {c}" for c in extra]
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def read_table(spark: SparkSession, base: str, name: str, check: bool = True) -> DataFrame:
    """Read one source table stored as Parquet under ``base``."""
    df = spark.read.parquet(table_path(base, name))
    return check_schema(df, name) if check else df


class P2PTables(Mapping[str, DataFrame]):
    """The source tables of one procure-to-pay snapshot, by table name.

    Tables are read lazily on first use and then reused, so a job that needs
    only two tables scans only two.
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 base: str | None = None, check: bool = True):
        self.spark = spark
        self.base = base
        self.check = check
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base is None or name not in SOURCE_SCHEMAS | EXTRA_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.base, name, self.check)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def __iter__(self):
        names = set(self._frames)
        if self.base is not None:
            names |= set(SOURCE_SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "P2PTables":
        """A copy with some tables swapped, for example a streaming micro-batch."""
        merged = {n: self._frames[n] for n in self._frames}
        merged.update(frames)
        return P2PTables(self.spark, merged, self.base, self.check)

    def check_all(self, names: Iterable[str] | None = None) -> None:
        """Check the declared columns and types of every (or the named) table."""
        for name in names or SOURCE_SCHEMAS:
            check_schema(self[name], name)


def load_tables(spark: SparkSession, base: str, check: bool = True) -> P2PTables:
    """Source tables stored as ``<base>/<table>.parquet``, read on demand.

    ``base`` may also be the destination of a staged snapshot; then the tables
    of its newest committed run are read.
    """
    runs = spark._jvm.org.apache.hadoop.fs.Path(f"{base.rstrip('/')}/run-*/{MANIFEST}")
    if runs.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(runs):
        run = latest_run(spark, base)
        staged = run_tables(spark, run)
        frames = {name: spark.read.parquet(f"{run}/{name}") for name in SOURCE_SCHEMAS | EXTRA_SCHEMAS if name in staged}
        return P2PTables(spark, {name: check_schema(df, name) if check else df for name, df in frames.items()})
    return P2PTables(spark, base=base, check=check)
