"""CSV staging round trip, snapshot staging, validation and JDBC extraction."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ocelot.schemas import AP_HOLDS, SOURCE_SCHEMAS
from ocelot.sources import jdbc
from ocelot.sources.staging import (
    CSV_READ_OPTIONS,
    CSV_WRITE_OPTIONS,
    empty_text_as_null,
    extract_snapshot,
    load_csv,
    read_staged,
    stage_csv,
    stage_table,
)
from ocelot.sources.tables import P2PTables, SchemaMismatch, check_schema, load_tables
from ocelot.sources.validate import key_health
from tests.compare import spark_bag


def tricky_holds(spark):
    # Made-up hold rows whose text stresses CSV quoting.
    rows = [
        (1, 10, "QTY", 'say "hi"', dt.datetime(2024, 1, 1, 1, 2, 3, 456789), None, "line1\nline2", "NA", dt.datetime(2024, 1, 2)),
        (2, None, "  edge ", "\ttab\t", dt.datetime(2024, 1, 1), "REL", "", "Y", None),
        (3, 11, "ÄÖ 漢字", "a,b;c", None, None, None, None, dt.datetime(2024, 1, 3)),
    ]
    return spark.createDataFrame(rows, AP_HOLDS)


def test_csv_round_trip(spark, scratch):
    src = tricky_holds(spark)
    stage_table(src, f"{scratch}/holds")
    back = read_staged(spark, f"{scratch}/holds", AP_HOLDS)
    assert back.count() == 3
    assert back.exceptAll(empty_text_as_null(src)).count() == 0


def test_schema_check(spark, data_dir):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    t.check_all()
    bad = t["ap_holds"].withColumn("hold_id", F.col("hold_id").cast("string"))
    try:
        check_schema(bad, "ap_holds")
        raise AssertionError("mismatch not detected")
    except SchemaMismatch as e:
        assert "hold_id" in str(e)


def test_snapshot_restricts_archives_and_cleans_lists(spark, data_dir, scratch):
    t = load_tables(spark, str(data_dir / "sf0.001"))
    run = extract_snapshot(t, scratch)
    staged = spark.read.parquet(f"{run}/po_header_archive")
    assert staged.groupBy("po_header_id").agg(F.max("revision_num").alias("m")).where("m < 1").count() == 0
    pays = spark.read.parquet(f"{run}/ap_payments")
    assert pays.where(F.exists("invoice_payment_ids", lambda x: x.isNull())).count() == 0
    assert pays.count() == t["ap_payments"].count()


def test_key_health(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "d")], "k long, v string")
    r = key_health(df, ("k",)).first()
    assert (r.rows, r.null_keys, r.repeated_rows, r.conflicting_keys) == (5, 1, 1, 1)


def test_jdbc_scans_on_embedded_derby(spark):
    url = "jdbc:derby:memory:ocelot_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    archive = spark.createDataFrame(
        [(1, 0, "a"), (1, 1, "b"), (2, 0, "c"), (3, 0, "d"), (3, 2, "e")], "PO_HEADER_ID long, REVISION_NUM long, COMMENTS string")
    archive.write.format("jdbc").option("url", url).option("dbtable", "ARCH").options(**props).mode("overwrite").save()
    got = jdbc.scan_discovered(spark, url, "ARCH", "PO_HEADER_ID", props=props, partition=("PO_HEADER_ID", 1, 4, 2))
    assert sorted((r[0], r[1]) for r in got.collect()) == [(1, 0), (1, 1), (3, 0), (3, 2)]
    assert [c.lower() for c in got.columns] == ["po_header_id", "revision_num", "comments"]
    some = jdbc.scan_filtered(spark, url, "ARCH", ["PO_HEADER_ID", "COMMENTS"], "COMMENTS", props=props)
    assert some.count() == 5


def _to_derby(df, url, table, props):
    # Derby holds decimals up to 31 digits and folds unquoted names to upper case.
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "decimal":
            c = c.cast("decimal(31,10)")
        cols.append(c.alias(f.name.upper()))
    df.select(*cols).write.format("jdbc").option("url", url).option("dbtable", table).options(**props).mode("overwrite").save()


def relational_copy(t):
    """The nested staged tables flattened into ERP parent and child tables."""
    inv = t["ap_invoices"]
    req = t["requisitions"]
    pay = t["ap_payments"]
    req_lines = req.select("requisition_header_id", F.explode("lines").alias("l")).select("requisition_header_id", "l.*")
    return {
        "ap_invoices": inv.drop("lines", "schedules"),
        "ap_invoice_lines": inv.select("invoice_id", F.explode("lines").alias("l")).select("invoice_id", "l.*"),
        "ap_payment_schedules": inv.select("invoice_id", F.explode("schedules").alias("s")).select("invoice_id", "s.*"),
        "requisition_headers": req.drop("lines"),
        "requisition_lines": req_lines.drop("distribution_ids"),
        "req_distributions": req_lines.select("requisition_line_id", F.posexplode("distribution_ids").alias("distribution_num", "distribution_id")),
        "ap_payment_history": pay.drop("invoice_payment_ids"),
        "ap_payment_hist_dists": pay.select("payment_history_id", F.explode("invoice_payment_ids").alias("invoice_payment_id")),
    }


def _sorted_lists(df):
    return df.select(*[F.sort_array(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
                       for f in df.schema.fields])


def test_extract_all_from_relational_database(spark, data_dir, scratch):
    from ocelot.sources.erp import DEFAULT_TABLES, extract_all

    t = load_tables(spark, str(data_dir / "sf0.001"))
    url = "jdbc:derby:memory:ocelot_erp;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    frames = {n: t[n] for n in DEFAULT_TABLES if n in t and n not in ("ap_invoices", "ap_payments")}
    frames.update(relational_copy(t))
    for logical, df in frames.items():
        _to_derby(df, url, DEFAULT_TABLES[logical], props)
    run = extract_all(spark, url, scratch, props, partitions={"rcv_transactions": ("TRANSACTION_ID", 0, 1 << 20, 3)})
    staged_ref = extract_snapshot(t, f"{scratch}/reference")
    from ocelot.schemas import SOURCE_SCHEMAS

    for name in SOURCE_SCHEMAS:
        got = _sorted_lists(spark.read.parquet(f"{run}/{name}"))
        want = _sorted_lists(spark.read.parquet(f"{staged_ref}/{name}")).select(*got.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name
    links = load_tables(spark, scratch)["po_lines"].select("po_header_id", "from_header_id")
    assert spark_bag(links) == spark_bag(t["po_lines"].select(*links.columns).where("from_header_id is not null"))


def test_nested_tables_survive_as_files_of_child_rows(spark, scratch):
    # made-up requisitions whose lists are empty, null, repeated or hold nulls, and text that CSV could break
    def line(k, text, ids):
        return (k, k, text, decimal.Decimal("1.5000000000"), None, dt.datetime(2024, 1, k, 0, 0, 0, k), ids)

    lines = [line(3, 'a "b",\r\nc\rd\\', [3, None, 1, 1]), line(1, " NA ", []), line(2, "null", None)]
    rows = [(1, "s", None, None, None, "\\", None, None, lines), (1, "s", None, None, None, "\\", None, None, lines),
            (2, None, None, None, None, None, None, None, []), (3, None, None, None, None, "#", None, None, None)]
    src = spark.createDataFrame(rows, SOURCE_SCHEMAS["requisitions"]).repartition(3)
    run = stage_csv(P2PTables(spark, {"requisitions": src}), scratch, ("requisitions",))
    back = load_csv(spark, run, ("requisitions",))["requisitions"]
    assert spark_bag(back) == spark_bag(src) and check_schema(back, "requisitions")
    # the order of the columns in the files does not matter
    turned = spark.read.options(**CSV_READ_OPTIONS).csv(f"{run}/requisitions.lines")
    turned.select(*reversed(turned.columns)).write.options(**CSV_WRITE_OPTIONS).csv(f"{run}/turned")
    assert spark_bag(read_staged(spark, f"{run}/turned", turned.schema)) == spark_bag(turned)
