"""Revision archives: revised entities, field-level diffs and change history.

An archive holds several full snapshots per entity key. Consecutive
revisions are compared with a ``lag`` over a window partitioned by the key
and a revision bucket, so the diff costs one shuffle of the archive however
wide it is, and an entity with very many revisions is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ocelot.functions.columns import object_ref, value_text
from ocelot.session import written

CHANGE_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("field", T.StringType(), False),
            T.StructField("old_value", T.StringType(), True),
            T.StructField("new_value", T.StringType(), True),
        ]
    ),
    False,
)


def revised_entities(archive: DataFrame, key: str, revision: str = "revision_num", min_revision: int = 1) -> DataFrame:
    """All revisions, revision 0 included, of entities having one numbered ``min_revision`` or more."""
    revised = archive.where(F.col(revision) >= min_revision).select(key).distinct()
    return archive.join(revised, key, "left_semi")


def _sortable(df: DataFrame, names: Sequence[str]) -> list[str]:
    # Columns usable as a sort tie-break (arrays of structs and maps are not orderable everywhere).
    kinds = (T.AtomicType,)
    return [n for n in names if isinstance(df.schema[n].dataType, kinds)]


# Revisions of one entity are split into buckets of this many revision numbers.
REVISION_BUCKET = 1024

_NULL_BUCKET = -(2**62)


def bucket_of(c: str, size: int | float) -> Column:
    """A bucket number that grows with ``c``; null values go to the first bucket."""
    return F.when(F.col(c).isNull(), F.lit(_NULL_BUCKET)).otherwise(F.floor(F.col(c) / F.lit(size)).cast("long"))


def with_previous(
    archive: DataFrame,
    key: str,
    cols: Sequence[str],
    order_by: Sequence[str] = ("revision_num", "last_update_date"),
    revision: str = "revision_num",
    bucket_size: int = REVISION_BUCKET,
    bucket: Column | None = None,
) -> DataFrame:
    """Each row with ``_prev``: a struct of ``cols`` of the row just before it (null for the first).

    Rows of a key are ordered by ``order_by`` and then by every orderable
    column of ``cols``, so exact repeats sit together and the order is total.
    To keep a key with a huge number of rows from landing in one task, the
    rows are split by ``(key, bucket)``, the bucket growing with the order
    (by default the revision number in buckets of ``bucket_size``): ``lag``
    runs within a bucket, and the first row of a bucket takes the last row of
    the previous non-empty bucket from a small per-bucket summary. The big
    rows are shuffled once; only the summaries are shuffled by key alone. Few
    keys have more revisions than a bucket holds: they are looked up first,
    from two columns, and only they get a summary.
    """
    order_cols = list(order_by) + [c for c in _sortable(archive, cols) if c not in order_by]
    state = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[F.col(c) for c in order_cols])
    keyed = archive.withColumn("_b", bucket if bucket is not None else bucket_of(revision, bucket_size))
    in_bucket = Window.partitionBy(key, "_b").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    stepped = keyed.select(
        "*", F.lag(state).over(in_bucket).alias("_prev_in"), F.row_number().over(in_bucket).alias("_pos")
    )
    if bucket is None:
        buckets = archive.select(key, bucket_of(revision, bucket_size).alias("_b"))
        long = written(buckets.groupBy(key).agg(F.min("_b").alias("_low"), F.max("_b").alias("_high")).where("_low < _high").select(key))
        if long.isEmpty():
            return stepped.withColumnRenamed("_prev_in", "_prev").drop("_pos", "_b")
        keyed = keyed.join(long, key, "left_semi")
    # One row per bucket (a map-side aggregate): its last row, then the last row of the bucket before.
    last_of_bucket = keyed.groupBy(key, "_b").agg(F.max_by(state, rank).alias("_last"))
    over_buckets = Window.partitionBy(key).orderBy("_b")
    bucket_before = last_of_bucket.select(key, "_b", F.lag("_last").over(over_buckets).alias("_prev_bucket"))
    return (
        stepped.join(bucket_before, [key, "_b"], "left")
        .withColumn("_prev", F.when(F.col("_pos") == 1, F.col("_prev_bucket")).otherwise(F.col("_prev_in")))
        .drop("_prev_in", "_prev_bucket", "_pos", "_b")
    )


def _revised_keys(archive: DataFrame, key: str, revision: str, min_revision: int) -> DataFrame:
    return archive.where(F.col(revision) >= min_revision).select(key).distinct()


def diff_revisions(
    archive: DataFrame,
    key: str,
    ignore: Sequence[str],
    order_by: Sequence[str] = ("revision_num", "last_update_date"),
    ts: str = "last_update_date",
    revision: str = "revision_num",
    min_revision: int | None = 1,
    bucket_size: int = REVISION_BUCKET,
) -> DataFrame:
    """Compare each revision with the one before it and list the differing fields.

    Revisions are ordered within ``key`` as in :func:`with_previous`. Every
    column except the key, ``ts`` and ``ignore`` is compared null-safely by
    typed value. One row per revision that differs: ``key``, ``revision``,
    ``ts`` and ``changes``, an array of ``(field, old_value, new_value)`` with
    the field name upper-cased, sorted by field. Values are rendered by
    :func:`value_text`. First revisions and unchanged revisions give no row.

    With ``min_revision`` set, only entities having a revision numbered that
    high or more are kept; the test is a semi-join of the (much smaller) diff
    output with the distinct revised keys.
    """
    skip = {key, ts, *ignore}
    compared = sorted((c for c in archive.columns if c not in skip), key=str.upper)
    step = with_previous(archive, key, compared, order_by, revision, bucket_size)
    dtypes = {f.name: f.dataType for f in archive.schema.fields}
    elements = [
        F.when(
            ~F.col(c).eqNullSafe(F.col("_prev")[c]),
            F.struct(
                F.lit(c.upper()).alias("field"),
                value_text(F.col("_prev")[c], dtypes[c]).alias("old_value"),
                value_text(F.col(c), dtypes[c]).alias("new_value"),
            ),
        )
        for c in compared
    ]
    changes = F.array_compact(F.array(*elements)) if elements else F.array().cast(CHANGE_TYPE)
    diffs = (
        step.where(F.col("_prev").isNotNull())
        .select(F.col(key), F.col(revision), F.col(ts).alias("ts"), changes.alias("changes"))
        .where(F.size("changes") > 0)
    )
    if min_revision is not None:
        diffs = diffs.join(_revised_keys(archive, key, revision, min_revision), key, "left_semi")
    return diffs


def ignored_only_revisions(
    archive: DataFrame,
    key: str,
    ignore: Sequence[str],
    order_by: Sequence[str] = ("revision_num", "last_update_date"),
    ts: str = "last_update_date",
    revision: str = "revision_num",
    min_revision: int = 1,
    bucket_size: int = REVISION_BUCKET,
) -> DataFrame:
    """Revisions equal to the previous one on every compared column but not on the ignored ones.

    The ignored set here includes ``ts``. Exact repeats do not qualify.
    """
    skip = {key, ts, *ignore}
    compared = [c for c in archive.columns if c not in skip]
    bookkeeping = [c for c in archive.columns if c in set(ignore) | {ts}]
    step = with_previous(archive, key, compared + bookkeeping, order_by, revision, bucket_size)
    cond = F.col("_prev").isNotNull()
    for c in compared:
        cond = cond & F.col(c).eqNullSafe(F.col("_prev")[c])
    any_differ = F.lit(False)
    for c in bookkeeping:
        any_differ = any_differ | ~F.col(c).eqNullSafe(F.col("_prev")[c])
    out = step.where(cond & any_differ).select(key, revision, F.col(ts).alias("ts"))
    return out.join(_revised_keys(archive, key, revision, min_revision), key, "left_semi")


def change_labels(diffs: DataFrame) -> DataFrame:
    """Add ``activity``: ``'Changed '`` plus the changed field names joined by ``'+'``."""
    return diffs.withColumn(
        "activity", F.concat(F.lit("Changed "), F.array_join(F.transform("changes", lambda x: x["field"]), "+"))
    )


def attribute_changes(diffs: DataFrame, key: str, object_type: str, prefix: str) -> DataFrame:
    """Object-change history: one row per changed field of each diff row with a known time.

    No minimum support applies. Columns: object_id, object_type, ts, field,
    old_value, new_value.
    """
    return (
        diffs.where(F.col("ts").isNotNull())
        .select(
            object_ref(prefix, F.col(key)).alias("object_id"),
            F.lit(object_type).alias("object_type"),
            F.col("ts"),
            F.inline("changes"),
        )
    )


def attribute_changes_wide(changes: DataFrame, fields: Sequence[str]) -> DataFrame:
    """The sparse layout of a change history: the new value in a column named after its field."""
    return changes.select(
        "object_id", "object_type", "ts", "field",
        *[F.when(F.col("field") == f, F.col("new_value")).alias(f) for f in fields],
    )


def state_at(
    archive: DataFrame,
    diffs: DataFrame,
    key: str,
    ignore: Sequence[str],
    at: str,
    ts: str = "last_update_date",
    revision: str = "revision_num",
) -> DataFrame:
    """Each entity's compared fields as of the time ``at``: its first revision with later changes applied.

    A revision takes effect at its ``ts``; one without takes effect together
    with the revision before it, or from the start if it is the first. One row
    per entity with a revision in effect: ``key``, the highest such
    ``revision`` and the fields that :func:`diff_revisions` compares, whose
    output is ``diffs``. Rows are split by revision bucket as in
    :func:`with_previous`, so an entity with very many revisions is spread
    over tasks.
    """
    compared = [f for f in archive.schema.fields if f.name not in {key, ts, *ignore}]
    bucket = bucket_of(revision, REVISION_BUCKET).alias("_b")
    revisions = archive.select(key, bucket, revision, ts).distinct()
    in_bucket = Window.partitionBy(key, "_b").orderBy(revision)
    buckets_before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    dated = F.when(F.col(ts).isNotNull(), F.col(revision))
    buckets = revisions.groupBy(key, "_b").agg(F.max_by(ts, dated).alias("_last"))
    earlier = buckets.select(key, "_b", F.last("_last", ignorenulls=True).over(buckets_before).alias("_earlier"))
    since = F.coalesce("_own", "_earlier")
    reached = (
        revisions.withColumn("_own", F.last(ts, ignorenulls=True).over(in_bucket))
        .join(earlier, [key, "_b"])
        .where(since.isNull() | (since <= F.lit(at).cast(T.TimestampNTZType())))
        .groupBy(key)
        .agg(F.max(revision).alias("_reached"))
    )
    changes = (
        diffs.select(key, bucket, revision, "changes")
        .join(buckets.select(key, "_b").join(reached, key), [key, "_b"])
        .where(F.col(revision) <= F.col("_reached"))
        .select(key, revision, F.inline("changes"))
    )
    latest = changes.groupBy(key).agg(*[
        F.max_by(F.struct("new_value"), F.when(F.col("field") == f.name.upper(), F.col(revision))).alias(f.name)
        for f in compared
    ])
    first = archive.groupBy(key).agg(F.min_by(F.struct(*[f.name for f in compared]), revision).alias("_first"))
    return reached.join(first, key).join(latest, key, "left").select(
        key,
        F.col("_reached").alias(revision),
        *[
            F.when(F.col(f.name).isNotNull(), F.col(f.name)["new_value"].cast(f.dataType)).otherwise(F.col("_first")[f.name]).alias(f.name)
            for f in compared
        ],
    )
