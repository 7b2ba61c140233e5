"""Reports without exact SQL: brute-force and tolerance checks."""

import datetime as dt
import math
import os

from compare import duck
from tableload.plans import landing, records
from tableload.plans.common import CONFIG_CTES


def test_approx_distinct_documents_within_tolerance(spark, sf001):
    con = duck(sf001)
    exact = dict(
        (r[0], (r[1], r[2]))
        for r in con.execute(
            CONFIG_CTES
            + "SELECT r.config_id, count(*), count(DISTINCT d.doc_no) FROM rent r "
            "JOIN delivered_records d USING (source_file) GROUP BY 1"
        ).fetchall()
    )
    got = {r["config_id"]: (r["n_rows"], r["n_docs"]) for r in records.approx_distinct_documents(spark, sf001).collect()}
    assert set(got) == set(exact)
    for cid, (rows, docs) in exact.items():
        assert got[cid][0] == rows
        assert abs(got[cid][1] - docs) <= 0.05 * docs


def test_lag_quantiles_rank_tolerance(spark, sf001):
    con = duck(sf001)
    lags = {}
    rows = con.execute(
        CONFIG_CTES
        + "SELECT config_id, src_table, name, epoch_us(modified_at) FROM ent"
    ).fetchall()
    import re

    pat = re.compile(r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.(\d{1,9}))?Z(/|\.[A-Za-z]+)?$")
    for cid, table, name, us in rows:
        prefix = table.lower() + "_"
        if not name.startswith(prefix):
            continue
        m = pat.match(name[len(prefix):])
        if not m:
            continue
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S").replace(tzinfo=dt.timezone.utc)
        stamp = base.timestamp() + (float("0." + m.group(3)) if m.group(3) else 0.0)
        lags.setdefault(cid, []).append(us / 1e6 - stamp)
    got = {r["config_id"]: r for r in landing.approx_delivery_lag_quantiles(spark, sf001).collect()}
    assert set(got) == set(lags)
    for cid, values in lags.items():
        values.sort()
        n = len(values)
        assert got[cid]["n"] == n
        for q, key in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[cid][key]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_incremental_replay_matches_sequential_runs(spark, sf001):
    """Replay day by day with a plain loop and compare."""
    con = duck(sf001)
    rows = con.execute(
        CONFIG_CTES
        + "SELECT r.name, r.modified_at, r.n_rows, r.src_table FROM rent r WHERE r.config_id = 1001"
    ).fetchall()
    table = rows[0][3]
    mark = table.lower() + "_2023-01-01T01:01:01.1644818Z"
    loaded = set()
    expected = {}
    day = dt.date(2022, 10, 1)
    while day <= dt.date(2025, 2, 28):
        end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        batch = [r for r in rows if r[0] not in loaded and r[1] < end and r[0] > mark]
        if batch:
            loaded.update(r[0] for r in batch)
            mark = max(r[0] for r in batch)
            expected[day] = (len(batch), sum(r[2] for r in batch), mark)
        day += dt.timedelta(days=1)
    got = {
        r["run_date"]: (r["files_loaded"], r["rows_loaded"], r["mark_after"])
        for r in landing.incremental_replay(spark, sf001).collect()
    }
    assert got == expected


def test_incremental_replay_on_odd_tables(spark, data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if os.path.isdir(odd):
        landing.incremental_replay(spark, odd).collect()
