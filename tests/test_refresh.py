"""A refreshed log equals one built from all rows."""

import pytest

from ocelot.plans.build import BuildOptions, build_p2p_log, read_log, read_run_table
from ocelot.plans.refresh import refresh_log, split_extracts, together
from ocelot.sources.tables import load_tables
from tests.compare import bag_diff, spark_bag

ALL = BuildOptions(qualify_lifecycle=True, object_interactions=True, accept_dmy_dates=True)


@pytest.mark.parametrize(("folder", "times", "options"), [
    ("sf0.001", ["2022-03-01 00:00:00", "2024-07-01 00:00:00"], BuildOptions()),
    ("odd", ["2023-01-01 00:00:00"], BuildOptions()),
    ("sf0.001", ["2023-06-01 00:00:00"], ALL),
])
def test_refreshed_log_equals_a_full_build(spark, data_dir, scratch, folder, times, options):
    t = load_tables(spark, str(data_dir / folder))
    earlier, rest = split_extracts(t, times[0])
    refreshed, built = f"{scratch}/refreshed", f"{scratch}/built"
    build_p2p_log(earlier, refreshed, options)
    before = spark_bag(read_log(spark, refreshed).events)
    for k, _ in enumerate(times):
        later, rest = split_extracts(rest, times[k + 1]) if k + 1 < len(times) else (rest, None)
        run = refresh_log(earlier, later, refreshed, f"extract {k}", options)
        assert refresh_log(earlier, later, refreshed, f"extract {k}", options) == run
        earlier = together(earlier, later)
    build_p2p_log(t, built, options)
    for name in ["events", "events_full", "relations", "objects", "object_changes", "header_diffs", "activity_counts", "activity_counts_before_gate"] + ["o2o"] * options.object_interactions:
        got, want = spark_bag(read_run_table(spark, refreshed, name)), spark_bag(read_run_table(spark, built, name))
        assert got == want, name + bag_diff(got, want)
    if len(times) == 1:
        changes = read_run_table(spark, refreshed, "event_changes")
        after = spark_bag(read_log(spark, refreshed).events)
        assert spark_bag(changes.where("change = 'added'").select("event_id", "activity", "ts")) == after - before
        assert spark_bag(changes.where("change = 'removed'").select("event_id", "activity", "ts")) == before - after
        assert before - after
