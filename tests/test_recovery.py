"""Refreshing copies, recovery to a moment, unified customers and the origin of values, against the brute-force replay."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from compare import data_dir, rows_of, spark_rows
from lakeshelf.operators import history as H
from lakeshelf.plans import customers, recovery, versions
from replay_brute_force import VALUES, highest, replay

NOW, MOMENT = datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2024, 12, 20, tzinfo=timezone.utc)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def world(request):
    base = data_dir(request.param)
    ops, log = (pd.read_parquet(f"{base}/{name}.parquet") for name in ("customer_ops", "table_log"))
    return base, ops, log, replay(ops, log), highest(log)


def dropped(log, at):
    """When each table dropped at a time was dropped."""
    toggles = log[log["action"].isin(["DROP TABLE", "UNDROP TABLE"]) & (log["event_ts"] <= at)].sort_values("event_id").groupby("table_id").last()
    return {t: e.event_ts for t, e in toggles.iterrows() if e.action == "DROP TABLE"}


def test_each_value_names_the_version_that_set_it(spark, world):
    base, _, log, states, hi = world
    events = {(e.table_id, int(e.version)): (e.principal, e.action) for e in log[log["version"].notna()].itertuples()}
    expected = []
    for t, m in hi.items():
        for key, row in states[(t, m)].items():
            for i, column in enumerate(VALUES):
                v = m
                while v and key in states[(t, v - 1)] and states[(t, v - 1)][key][i] == row[i]:
                    v -= 1
                expected.append((t, key, column, row[i], v, *events.get((t, v), (None, None))))
    assert spark_rows(versions.last_change_per_value(spark, base).drop("event_ts"))[1] == rows_of(expected)


def test_one_record_per_customer(spark, world):
    base, ops, log, _, hi = world
    # Replaying with the time of each change in place of the phone number tells when every row was written.
    times = replay(ops.assign(phone=ops["commit_ts"]), log)
    phones = replay(ops, log)
    gone = dropped(log, NOW)
    rows = defaultdict(list)
    for t, m in hi.items():
        if t not in gone:
            for key, row in phones[(t, m)].items():
                if key is not None:
                    rows[key].append((times[(t, m)][key][-1], -t, row))
    expected = []
    for key, found in rows.items():
        given = [[r[i] for *_, r in sorted(found, key=lambda f: f[:2]) if r[i] and r[i].strip(" ")] for i in range(len(VALUES))]
        expected.append((key, *[g[-1] if g else None for g in given], len(found), sorted(c for c, g in zip(VALUES, given) if len(set(g)) > 1)))
    assert spark_rows(customers.unified_customers(spark, base))[1] == rows_of(expected)


def test_refreshed_copies_equal_their_sources(spark, world):
    base, _, log, states, hi = world
    gone = dropped(log, NOW)
    sources = {e.table_id: int(e.source_table_id) for e in log[(log["version"] == 0) & (log["action"] == "DEEP CLONE")].itertuples()
               if e.table_id not in gone and e.source_table_id not in gone}
    expected, after = [], {}
    for copy, source in sources.items():
        root = source
        while root in sources:
            root = sources[root]
        old, new = states[(copy, hi[copy])], states[(root, hi[root])]
        counts = len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()), len(old.keys() - new.keys())
        expected.append((copy, source, *counts, len(new)))
        after[copy] = (hi[copy] + any(counts), new)
    tables = versions.customer_tables(spark, base)
    columns = ["table_id", "source_table_id", "inserted", "updated", "deleted", "n_rows"]
    assert expected and spark_rows(recovery.refresh_deep_clones(tables).select(columns))[1] == rows_of(expected)
    rows = [(t, *after.get(t, (m, states[(t, m)]))) for t, m in hi.items()]
    assert spark_rows(tables.current())[1] == rows_of((t, v, k, *row) for t, v, state in rows for k, row in state.items())
    again = recovery.refresh_deep_clones(tables)
    assert again.where("inserted + updated + deleted > 0").isEmpty()
    assert {r.table_id: r.version for r in H.highest_versions(H.commits(tables.log)).collect()} == {t: v for t, v, _ in rows}


def test_tables_return_to_one_moment(spark, world):
    base, _, log, states, hi = world
    held = {at: {} for at in (MOMENT, NOW)}
    for t, events in log[log["version"].notna()].sort_values("version").groupby("table_id"):
        for v, time in zip(events["version"].astype(int), events["event_ts"].cummax()):
            for at in held:
                if time <= at:
                    held[at][t] = v
    then, now = ({t: v for t, v in held[at].items() if t not in dropped(log, at)} for at in (MOMENT, NOW))
    expected = []
    for t in then.keys() | now.keys():
        if t not in then:
            expected.append((t, "removed", None, None))
        elif t not in now and dropped(log, NOW)[t] < NOW - timedelta(days=7):
            expected.append((t, "lost", None, None))
        else:
            outcome = "undropped" if t not in now else "restored" if then[t] < hi[t] else "unchanged"
            expected.append((t, outcome, then[t], len(states[(t, then[t])])))
    assert spark_rows(recovery.recover_tables_to_time(spark, base))[1] == rows_of(expected)
