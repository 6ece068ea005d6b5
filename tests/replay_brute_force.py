"""Brute-force, single-process replay of versioned tables, used only to check the Spark jobs.

It walks every table's versions in order and keeps a Python dict per version,
exactly as the table semantics read: version 0 empty or the source's state, a
restore copies an old state, other versions apply their changes in order.
"""

from __future__ import annotations

import pandas as pd

VALUES = ["full_name", "email", "signup_date", "city", "country", "phone"]


def _key(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def replay(ops: pd.DataFrame, log: pd.DataFrame) -> dict[tuple[int, int], dict]:
    """All states: (table_id, version) -> {customer_id: tuple(values)}."""
    ops = ops.astype(object).where(ops.notna(), None)
    versions = log[log["version"].notna()].copy()
    versions["version"] = versions["version"].astype(int)
    by_table = {tid: g.sort_values("version") for tid, g in versions.groupby("table_id")}
    ops_by = {k: g.sort_values("op_seq") for k, g in ops.groupby(["table_id", "version"], dropna=False)}
    states: dict[tuple[int, int], dict] = {}

    def state(tid: int, v: int) -> dict:
        if (tid, v) in states:
            return states[(tid, v)]
        rows = by_table[tid]
        match = rows[rows["version"] == v]
        ev = match.iloc[0] if len(match) else None
        if ev is None:
            # A version known only from its row changes is an ordinary one.
            s = dict(state(tid, v - 1)) if v > 0 else {}
            g = ops_by.get((tid, v))
            if g is not None:
                for r in g.itertuples(index=False):
                    k = _key(r.customer_id)
                    if str(r.change_type).lower() == "delete":
                        s.pop(k, None)
                    else:
                        s[k] = tuple(getattr(r, c) for c in VALUES)
            states[(tid, v)] = s
            return s
        if v == 0:
            if pd.notna(ev["source_table_id"]):
                s = dict(state(int(ev["source_table_id"]), int(ev["source_version"])))
            else:
                s = {}
        elif str(ev["action"]).upper() == "RESTORE" and pd.notna(ev["restore_version"]):
            s = dict(state(tid, int(ev["restore_version"])))
        else:
            s = dict(state(tid, v - 1))
            g = ops_by.get((tid, v))
            if g is not None:
                for r in g.itertuples(index=False):
                    k = _key(r.customer_id)
                    if str(r.change_type).lower() == "delete":
                        s.pop(k, None)
                    else:
                        s[k] = tuple(getattr(r, c) for c in VALUES)
        states[(tid, v)] = s
        return s

    for tid, rows in by_table.items():
        for v in range(int(rows["version"].max()) + 1):
            state(tid, v)
    return states


def highest(log: pd.DataFrame) -> dict[int, int]:
    v = log[log["version"].notna()]
    return {int(t): int(m) for t, m in v.groupby("table_id")["version"].max().items()}
