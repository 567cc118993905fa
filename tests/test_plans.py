"""Plan checks: the decoder stays JVM-side, windows are partitioned, filters stay above decoding."""

from arpledger.operators import decode as dec
from arpledger.operators import tracking as trk
from helpers import frames_df
from test_decode import ARP, ND


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoder_has_no_python(spark):
    frames = dec.cut_frames(frames_df(spark, [("eth0", 1, 0, ARP), ("eth0", 2, 1, ND)]))
    plan = _plan(dec.observations(frames))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_filter_is_not_pushed_into_decoding(spark):
    frames = dec.cut_frames(frames_df(spark, [("eth0", 1, 0, ARP), ("eth0", 2, 1, ND)]))
    plan = dec.accepted_only(dec.decode(frames))._jdf.queryExecution().optimizedPlan().toString()
    # The filter sits on the decoded columns, so the option walk appears once.
    assert plan.count("aggregate(") == 1


def test_tracking_windows_are_partitioned(spark):
    frames = dec.cut_frames(frames_df(spark, [("eth0", 1, 0, ARP), ("eth0", 2, 1, ND)]))
    obs = dec.observations_with_duplicates(frames)
    plan = _plan(trk.history_runs(obs, expiry=None))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        assert "windowspecdefinition(ifname" in line, line


def test_scan_reads_only_needed_columns(spark, data_root):
    import os

    from arpledger.plans import registry
    plan = _plan(registry.with_vendor(spark, os.path.join(data_root, "sf0.01")))
    scans = [line for line in plan.splitlines() if "ipmap.parquet" in line or "ReadSchema" in line]
    assert any("ReadSchema: struct<hwaddr:string>" in line for line in scans), scans
