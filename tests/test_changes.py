"""Revision diffs: ordering, null handling, repeats, support and the replay property."""

import datetime as dt


from ocelot.operators.changes import (
    attribute_changes,
    change_labels,
    diff_revisions,
    ignored_only_revisions,
    revised_entities,
)
from ocelot.operators.events import frequent_activities

SCHEMA = "k long, revision_num long, last_update_date timestamp_ntz, note string, qty long, stamp string"


def d(day):
    return dt.datetime(2024, 1, day)


def archive(spark):
    rows = [
        # entity 1: A -> B -> A on note, given out of order, with an exact repeat of revision 1
        (1, 2, d(3), "A", 1, "x"),
        (1, 0, d(1), "A", 1, "x"),
        (1, 1, d(2), "B", 1, "y"),
        (1, 1, d(2), "B", 1, "y"),
        # entity 2: value to null, then null to empty text, then a bookkeeping-only revision
        (2, 0, d(1), "v", 5, "s"),
        (2, 1, d(4), None, 5, "s"),
        (2, 2, d(5), "", None, "s"),
        (2, 3, None, "", None, "t"),
        # entity 3: only revision 0
        (3, 0, d(1), "z", 1, "s"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_revised_entities_keeps_all_revisions(spark):
    got = revised_entities(archive(spark), "k").groupBy("k").count().orderBy("k").collect()
    assert [(r[0], r[1]) for r in got] == [(1, 4), (2, 4)]


def test_diff_rules(spark):
    diffs = diff_revisions(archive(spark), "k", ignore=("stamp", "revision_num"))
    got = {(r.k, r.revision_num): [tuple(c) for c in r.changes] for r in diffs.collect()}
    assert got == {
        (1, 1): [("NOTE", "A", "B")],
        (1, 2): [("NOTE", "B", "A")],
        (2, 1): [("NOTE", "v", None)],
        (2, 2): [("NOTE", None, ""), ("QTY", "5", None)],
    }


def test_ignored_only_revisions(spark):
    got = ignored_only_revisions(archive(spark), "k", ignore=("stamp", "revision_num")).collect()
    assert [(r.k, r.revision_num, r.ts) for r in got] == [(2, 3, None)]


def test_labels_count_whole(spark):
    rows = [(1, "Changed A+B"), (2, "Changed A+B"), (3, "Changed A"), (4, "Changed a")]
    df = spark.createDataFrame(rows, "id long, activity string")
    kept = sorted(r.id for r in frequent_activities(df, 2).collect())
    assert kept == [1, 2]


def test_change_labels_and_history(spark):
    diffs = diff_revisions(archive(spark), "k", ignore=("stamp", "revision_num"))
    labels = sorted(r.activity for r in change_labels(diffs).collect())
    assert labels == ["Changed NOTE", "Changed NOTE", "Changed NOTE", "Changed NOTE+QTY"]
    hist = attribute_changes(diffs, "k", "THING", "T_").collect()
    assert len(hist) == 5 and {r.object_id for r in hist} == {"T_1", "T_2"}


def test_replaying_changes_gives_last_revision(spark, data_dir):
    # Applying every change in order to the first revision yields the last one on compared columns.
    arch = spark.read.parquet(str(data_dir / "sf0.001" / "po_header_archive.parquet"))
    from ocelot.schemas import HEADER_IGNORED

    revised = revised_entities(arch, "po_header_id")
    diffs = diff_revisions(revised, "po_header_id", HEADER_IGNORED)
    compared = [c for c in arch.columns if c not in set(HEADER_IGNORED) | {"po_header_id", "last_update_date"}]
    from ocelot.functions.columns import value_text

    types = {f.name: f.dataType for f in arch.schema.fields}
    texts = revised.select("po_header_id", "revision_num", "last_update_date",
                           *[value_text(c, types[c]).alias(c.upper()) for c in compared]).collect()
    by_key = {}
    for r in texts:
        by_key.setdefault(r.po_header_id, []).append(r)
    changes = {}
    for r in diffs.collect():
        changes.setdefault(r.po_header_id, []).append(r)
    for key, revs in by_key.items():
        revs.sort(key=lambda r: (r.revision_num, r.last_update_date or dt.datetime.min))
        state = {c.upper(): revs[0][c.upper()] for c in compared}
        for ch in sorted(changes.get(key, []), key=lambda r: r.revision_num):
            for f in ch.changes:
                assert state[f.field] == f.old_value
                state[f.field] = f.new_value
        assert state == {c.upper(): revs[-1][c.upper()] for c in compared}


def test_bucketed_previous_equals_single_bucket(spark, data_dir):
    from ocelot.schemas import HEADER_IGNORED

    arch = spark.read.parquet(str(data_dir / "odd" / "po_header_archive.parquet"))

    def rows(size):
        out = diff_revisions(arch, "po_header_id", HEADER_IGNORED, bucket_size=size).collect()
        return sorted((r.po_header_id, r.revision_num, str(r.ts), tuple(map(tuple, r.changes))) for r in out)

    whole = rows(1 << 40)
    assert whole == rows(1) == rows(3) and len(whole) > 0


def test_bucketed_ignored_only(spark):
    a = [(r.k, r.revision_num) for r in ignored_only_revisions(archive(spark), "k", ("stamp", "revision_num"), bucket_size=1).collect()]
    assert a == [(2, 3)]
