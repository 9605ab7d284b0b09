"""The command line builds a log and exports it; each command prints its committed run folder."""

from ocelot.__main__ import main
from ocelot.plans.build import DEFAULT_INPUTS
from ocelot.plans.refresh import split_extracts
from ocelot.sinks.runs import latest_run
from ocelot.sources.tables import load_tables


def test_build_then_export(spark, data_dir, scratch, capsys):
    assert main(["build", "--source", str(data_dir / "sf0.001"), "--dest", f"{scratch}/log", "--qualify"]) == 0
    run = capsys.readouterr().out.strip().splitlines()[-1]
    assert run == latest_run(spark, f"{scratch}/log")
    events = spark.read.parquet(f"{run}/events").count()
    assert events > 0
    assert spark.read.parquet(f"{run}/relations").where("qualifier is null").count() == 0
    assert main(["export", "--log", f"{scratch}/log", "--dest", f"{scratch}/ocel2", "--layout", "tables"]) == 0
    out = capsys.readouterr().out.strip().splitlines()[-1]
    assert spark.read.parquet(f"{out}/event").count() == events


def test_refresh_adds_a_later_extract(spark, data_dir, scratch, capsys):
    for name, part in zip(("earlier", "later"), split_extracts(load_tables(spark, str(data_dir / "sf0.001")), "2023-01-01 00:00:00"), strict=True):
        for table in DEFAULT_INPUTS:
            part[table].write.parquet(f"{scratch}/{name}/{table}.parquet")
    main(["build", "--source", f"{scratch}/earlier", "--dest", f"{scratch}/log"])
    refresh = ["refresh", "--log", f"{scratch}/log", "--source", f"{scratch}/earlier", "--later", f"{scratch}/later"]
    assert main(refresh) == 0 == main(refresh)
    runs = capsys.readouterr().out.strip().splitlines()[-2:]
    assert runs[0] == runs[1] == latest_run(spark, f"{scratch}/log")
    assert spark.read.parquet(f"{runs[0]}/event_changes").count() > 0
