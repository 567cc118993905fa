"""Jobs with reference SQL return the same rows as DuckDB over the same tables."""

import os

import duckdb
import pytest

from arpledger.plans import analytics, history, registry

CASES = [
    (analytics.duplicate_frames, analytics.DUPLICATE_FRAMES_SQL),
    (analytics.late_frames, analytics.LATE_FRAMES_SQL),
    (history.read_history, history.READ_HISTORY_SQL),
    (history.current_bindings, history.CURRENT_BINDINGS_SQL),
    (history.expire_history, history.EXPIRE_HISTORY_SQL),
    (registry.load_registry, registry.LOAD_REGISTRY_SQL),
    (registry.dedupe_registry, registry.DEDUPE_REGISTRY_SQL),
    (registry.build_registry, registry.BUILD_REGISTRY_SQL),
    (registry.registry_rejects, registry.REGISTRY_REJECTS_SQL),
    (registry.with_vendor, registry.WITH_VENDOR_SQL),
    (registry.vendor_lookup, registry.VENDOR_LOOKUP_SQL),
]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["frames", "ipmap", "monitors", "oui_lines", "lookups"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    got = sorted(tuple(_norm(x) for x in r) for r in job(spark, data_dir).collect())
    expected = sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())
    assert got == expected
