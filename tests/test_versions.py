"""Version jobs against a brute-force replay of every table version, on regular and odd tables."""

from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import data_dir, rows_of, spark_rows
from lakeshelf.plans import versions as V
from replay_brute_force import highest, replay

DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def world(request):
    base = data_dir(request.param)
    ops = pd.read_parquet(f"{base}/customer_ops.parquet")
    log = pd.read_parquet(f"{base}/table_log.parquet")
    return base, log, replay(ops, log), highest(log)


def state_rows(states, targets, out_version=None):
    out = []
    for t, v in targets.items():
        for k, vals in states[(t, v)].items():
            out.append((t, out_version(t, v) if out_version else v, k) + vals)
    return rows_of(out)


def test_current(spark, world):
    base, _, states, hi = world
    assert spark_rows(V.apply_commits_current(spark, base))[1] == state_rows(states, hi)


def test_as_of_version(spark, world):
    base, _, states, hi = world
    assert spark_rows(V.snapshot_as_of_version(spark, base))[1] == state_rows(states, {t: m // 2 for t, m in hi.items()})


def test_as_of_timestamp(spark, world):
    base, log, states, _ = world
    at = pd.Timestamp(datetime(2024, 10, 1, tzinfo=timezone.utc))
    targets = {}
    for t, g in log[log["version"].notna()].groupby("table_id"):
        ts = dict(zip(g["version"].astype(int), g["event_ts"]))
        eff, best = None, None
        for v in range(int(g["version"].max()) + 1):
            if v in ts:
                eff = ts[v] if eff is None or ts[v] > eff else eff
            if eff is not None and eff <= at:
                best = v
        if best is not None:
            targets[int(t)] = best
    assert spark_rows(V.snapshot_as_of_timestamp(spark, base))[1] == state_rows(states, targets)


def test_restore(spark, world):
    base, _, states, hi = world
    targets = {t: 1 for t, m in hi.items() if m >= 3}
    expected = state_rows(states, targets, out_version=lambda t, v: hi[t] + 1)
    assert spark_rows(V.restore_to_version(spark, base))[1] == expected


def _diff(states, hi):
    out = []
    for t, m in hi.items():
        a, b = states[(t, m // 2)], states[(t, m)]
        for k in set(a) | set(b):
            if k not in a:
                out.append((t, k, "insert") + b[k])
            elif k not in b:
                out.append((t, k, "delete") + (None,) * 6)
            elif a[k] != b[k]:
                out.append((t, k, "update") + b[k])
    return rows_of(out)


def test_diff_by_key(spark, world):
    base, _, states, hi = world
    assert spark_rows(V.version_diff_by_key(spark, base))[1] == _diff(states, hi)


def test_diff_rows(spark, world):
    base, _, states, hi = world
    out = []
    for t, m in hi.items():
        a = {(k,) + v for k, v in states[(t, m // 2)].items()}
        b = {(k,) + v for k, v in states[(t, m)].items()}
        out += [(t, "removed") + r for r in a - b] + [(t, "added") + r for r in b - a]
    assert spark_rows(V.version_diff_rows(spark, base))[1] == rows_of(out)


def test_diff_of_null_keys_copies_and_restores(spark, tmp_path):
    # Made-up log: version 4 of table 1 goes back to version 1, and table 2 starts as a clone of table 1 at version 3.
    events = [*[(1, v, "WRITE", None, None, None) for v in range(4)], (1, 4, "RESTORE", None, None, 1), (2, 0, "DEEP CLONE", 1, 3, None), (2, 1, "WRITE", None, None, None)]
    spark.createDataFrame([(10 * t + v, t, v, *rest) for t, v, *rest in events],
                          "event_id long, table_id long, version long, action string, source_table_id long, source_version long, restore_version long").withColumns(
        {"event_ts": F.current_timestamp(), "principal": F.lit("p")}).write.parquet(f"{tmp_path}/table_log.parquet")
    changes = [(1, 1, 0, "insert", "a", "x"), (1, 1, 0, "insert", "a", "x"), (1, 1, 1, "insert", None, "x"), (1, 2, 0, "update", "a", None),
               (1, 2, 1, "UPDATE", None, "y"), (1, 3, 0, "insert", "b", "x"), (2, 1, 0, "delete", "b", None), (2, 1, 1, "update", "a", None)]
    spark.createDataFrame([(*change[:-1], "n", "e", "d", change[-1], "DE", None) for change in changes],
                          "table_id long, version long, op_seq long, change_type string, customer_id string, full_name string, email string, "
                          "signup_date string, city string, country string, phone string").write.parquet(f"{tmp_path}/customer_ops.parquet")
    rows = V.version_diff_rows(spark, str(tmp_path)).select("table_id", "side", "customer_id", "city")
    assert spark_rows(rows)[1] == rows_of([(1, "removed", "a", None), (1, "added", "a", "x"), (1, "removed", None, "y"), (1, "added", None, "x"), (2, "removed", "b", "x")])
    by_key = V.version_diff_by_key(spark, str(tmp_path)).select("table_id", "change", "customer_id", "city")
    assert spark_rows(by_key)[1] == rows_of([(1, "update", "a", "x"), (1, "update", None, "x"), (2, "delete", "b", None)])


def test_change_feed_and_history(spark, world):
    base, log, states, hi = world
    feed = []
    for t, m in hi.items():
        for v in range(1, m + 1):
            a, b = states[(t, v - 1)], states[(t, v)]
            for k in set(a) | set(b):
                if k not in a:
                    feed.append((t, v, k, "insert") + b[k])
                elif k not in b:
                    feed.append((t, v, k, "delete") + (None,) * 6)
                elif a[k] != b[k]:
                    feed.append((t, v, k, "update") + b[k])
    assert spark_rows(V.change_feed_between_versions(spark, base))[1] == rows_of(feed)
    hist = V.table_history(spark, base).collect()
    assert len(hist) == int(log["version"].notna().sum())
    for r in hist:
        assert r["n_rows"] == len(states[(r["table_id"], r["version"])])


def test_shallow_clone(spark, world):
    base, log, states, _ = world
    clones = log[(log["action"] == "SHALLOW CLONE") & log["source_table_id"].notna()]
    expected = [(int(c.table_id), k) + v for c in clones.itertuples()
                for k, v in states[(int(c.source_table_id), int(c.source_version))].items()]
    assert spark_rows(V.shallow_clone(spark, base))[1] == rows_of(expected)


def test_update(spark, world):
    base, _, states, hi = world
    updated = []
    for t, m in hi.items():
        for k, v in states[(t, m)].items():
            full_name, email, signup, city, country, phone = v
            if country == "DE":
                v = (full_name, email, signup, city.upper() if city is not None else None, "Germany", phone)
            updated.append((t, m + 1, k) + v)
    assert spark_rows(V.update_where(spark, base))[1] == rows_of(updated)


def test_key_history(spark, world):
    base, log, states, hi = world
    ops = pd.read_parquet(f"{base}/customer_ops.parquet")
    deletes = ops[(ops["change_type"] == "delete") & ops["customer_id"].notna()].drop_duplicates()["customer_id"].value_counts()
    key = min(deletes[deletes == deletes.max()].index)
    events = {(e.table_id, e.version): (e.action, e.event_ts.to_pydatetime(), e.principal) for e in log.itertuples() if e.version == e.version}
    expected = []
    for t, m in hi.items():
        before = None
        for v in range(m + 1):
            now = states[(t, v)].get(key)
            if now != before:
                change = "insert" if before is None else "delete" if now is None else "update"
                expected.append((t, v, key, change, *events.get((t, v), (None,) * 3), *(now or (None,) * 6)))
            before = now
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = V.key_history(spark, base).withColumn("event_ts", F.date_format("event_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert spark_rows(got)[1] == rows_of((*r[:5], r[5] and r[5].strftime("%Y-%m-%d %H:%M:%S.%f"), *r[6:]) for r in expected)


def test_copy_drift(spark, world):
    base, log, states, hi = world
    expected = []
    for e in log[(log["version"] == 0) & log["source_table_id"].notna()].itertuples():
        copy, source = states[(e.table_id, hi[e.table_id])], states[(int(e.source_table_id), hi[int(e.source_table_id)])]
        shared = copy.keys() & source.keys()
        same = sum(copy[k] == source[k] for k in shared)
        expected.append((e.table_id, int(e.source_table_id), e.action, hi[int(e.source_table_id)] - int(e.source_version), same,
                         len(shared) - same, len(copy) - len(shared), len(source) - len(shared)))
    assert expected and spark_rows(V.copy_drift_report(spark, base))[1] == rows_of(expected)


def test_ctas_copies_current_rows(spark, world):
    base, _, states, hi = world
    expected = [(t, k) + v for t, m in hi.items() for k, v in states[(t, m)].items()]
    assert spark_rows(V.ctas_copy(spark, base))[1] == rows_of(expected)


def test_deep_clone_counts_rows_and_keeps_one_version(spark, world):
    base, _, states, hi = world
    got = {r["source_table_id"]: r for r in V.deep_clone(spark, base).collect()}
    assert sorted(got) == sorted(hi)
    for t, m in hi.items():
        assert got[t]["n_rows"] == len(states[(t, m)]) and got[t]["history_versions"] == 1


def test_undrop_recovers_rows(spark, world):
    base, _, states, hi = world
    for r in V.undrop_table(spark, base).collect():
        if r["undone"]:
            assert r["n_rows"] == len(states[(r["table_id"], hi[r["table_id"]])])
        else:
            assert r["n_rows"] is None


def test_daily_change_summary(spark, world):
    base, log, states, hi = world
    logged = log[log["version"].notna()]
    expected: dict = {}
    for r in logged.itertuples(index=False):
        t, v = int(r.table_id), int(r.version)
        day = pd.Timestamp(r.event_ts).tz_convert("UTC").date() if pd.Timestamp(r.event_ts).tzinfo \
            else pd.Timestamp(r.event_ts).date()
        row = expected.setdefault((t, day), [0, 0, 0, 0])
        row[0] += 1
        if v >= 1:
            a, b = states[(t, v - 1)], states[(t, v)]
            row[1] += sum(1 for k in b if k not in a)
            row[2] += sum(1 for k in b if k in a and a[k] != b[k])
            row[3] += sum(1 for k in a if k not in b)
    got = {(r["table_id"], r["day"]): [r["versions"], r["inserted"], r["updated"], r["deleted"]]
           for r in V.daily_change_summary(spark, base).collect()}
    assert got == expected


def test_reads_by_name_and_by_location(spark, world):
    base, log, states, hi = world
    log = log.sort_values("event_id")
    creates = log[log["action"].isin(["CREATE TABLE", "CREATE TABLE AS SELECT", "DEEP CLONE", "SHALLOW CLONE"])]
    holder = {}
    for r in creates.itertuples(index=False):
        holder[f"{r.catalog_name}.{r.schema_name}.{r.table_name}"] = int(r.table_id)
    toggles = log[log["action"].isin(["DROP TABLE", "UNDROP TABLE"])]
    dropped = {int(t) for t, g in toggles.groupby("table_id") if g.iloc[-1]["action"] == "DROP TABLE"}
    by_name = [(name, k) + v for name, t in holder.items() if t not in dropped
               for k, v in states[(t, hi[t])].items()]
    assert spark_rows(V.scan_table_current(spark, base))[1] == rows_of(by_name)
    owner = {loc: int(g.iloc[-1]["table_id"]) for loc, g in log.groupby("location")}
    by_location = [(loc, k) + v for loc, t in owner.items() if t in hi for k, v in states[(t, hi[t])].items()]
    assert spark_rows(V.scan_table_by_location(spark, base))[1] == rows_of(by_location)


def test_row_filter_read_matches_plain_python(spark, world):
    import re

    from lakeshelf.plans import governance

    base, log, states, hi = world
    members = pd.read_parquet(f"{base}/memberships.parquet")
    rules = pd.read_parquet(f"{base}/access_rules.parquet")

    def norm(name):
        return name.strip().lower()

    edges = {}
    for r in members.itertuples(index=False):
        edges.setdefault(norm(r.principal), set()).add(norm(r.group_name))
    me, groups, todo = norm("dara.mensah@example.org"), set(), [norm("dara.mensah@example.org")]
    while todo:
        for g in edges.get(todo.pop(), ()):
            if g not in groups:
                groups.add(g)
                todo.append(g)
    groups.discard(me)

    def applies(pattern, name):
        regex = ".*".join(re.escape(p) for p in pattern.split("*"))
        return re.fullmatch(regex, name, flags=re.IGNORECASE) is not None

    log = log.sort_values("event_id")
    holder = {}
    for r in log[log["action"].isin(["CREATE TABLE", "CREATE TABLE AS SELECT", "DEEP CLONE", "SHALLOW CLONE"])].itertuples():
        holder[f"{r.catalog_name}.{r.schema_name}.{r.table_name}"] = (int(r.table_id), r.table_name)
    toggles = log[log["action"].isin(["DROP TABLE", "UNDROP TABLE"])]
    dropped = {int(t) for t, g in toggles.groupby("table_id") if g.iloc[-1]["action"] == "DROP TABLE"}
    expected = []
    for name, (t, short) in holder.items():
        if t in dropped:
            continue
        filters = [r for r in rules.itertuples(index=False)
                   if r.rule_kind == "row_filter" and applies(r.table_pattern, short)]
        for k, v in states[(t, hi[t])].items():
            country = v[4]
            ok = not filters or any(norm(r.group_name) in groups and
                                    (r.allowed_values is None or country in list(r.allowed_values))
                                    for r in filters)
            if ok:
                expected.append((name, k) + v)
    assert spark_rows(governance.row_filter_read(spark, base))[1] == rows_of(expected)


def test_column_mask_read_matches_plain_python(spark, world):
    import re

    from lakeshelf.plans import governance

    base, log, states, hi = world
    members = pd.read_parquet(f"{base}/memberships.parquet")
    rules = pd.read_parquet(f"{base}/access_rules.parquet").sort_values("rule_id")

    def norm(name):
        return name.strip().lower()

    edges = {}
    for r in members.itertuples(index=False):
        edges.setdefault(norm(r.principal), set()).add(norm(r.group_name))
    me = norm("ana.voss@example.org")
    groups, todo = set(), [me]
    while todo:
        for g in edges.get(todo.pop(), ()):
            if g not in groups:
                groups.add(g)
                todo.append(g)
    groups.discard(me)

    def applies(pattern, name):
        return re.fullmatch(".*".join(re.escape(p) for p in pattern.split("*")), name, flags=re.IGNORECASE) is not None

    columns = {"fullname": 0, "email": 1, "phone": 5}
    log = log.sort_values("event_id")
    holder = {}
    for r in log[log["action"].isin(["CREATE TABLE", "CREATE TABLE AS SELECT", "DEEP CLONE", "SHALLOW CLONE"])].itertuples():
        holder[f"{r.catalog_name}.{r.schema_name}.{r.table_name}"] = (int(r.table_id), r.table_name)
    toggles = log[log["action"].isin(["DROP TABLE", "UNDROP TABLE"])]
    dropped = {int(t) for t, g in toggles.groupby("table_id") if g.iloc[-1]["action"] == "DROP TABLE"}
    expected = []
    for name, (t, short) in holder.items():
        if t in dropped:
            continue
        masks = {}
        for position in columns.values():
            hits = [r for r in rules.itertuples(index=False) if r.rule_kind == "column_mask"
                    and columns.get(r.column_name.strip().lower()) == position and applies(r.table_pattern, short)]
            if hits and not any(norm(r.group_name) in groups for r in hits):
                masks[position] = hits[0].mask_value
        for k, v in states[(t, hi[t])].items():
            v = tuple(masks.get(i, x) if i in masks else x for i, x in enumerate(v))
            expected.append((name, k) + v)
    assert spark_rows(governance.column_mask_read(spark, base))[1] == rows_of(expected)
