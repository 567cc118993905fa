"""Binding tracking: changes, heartbeats, retention sweeps and history runs.

Per address key ``(ifname, iptype, ipaddr)`` the sightings are ordered by
``(ts, seq)``.  A *change* is a key's first sighting or one whose MAC differs
from the previous sighting.  A run of one MAC keeps a last-update time ``u``
that moves only when a sighting comes 8 hours (28,800 s) or more after it.
Retention sweeps end runs whose ``u`` fell out of the interface's retention.

Scale design
------------
* One sort puts the sightings of each address in order, and one pass over them keeps
  those that begin a run or move its last-update time (``run_heartbeats``): a few a day for
  each address.  Everything downstream works on these.
* An address with more than ``BUSY`` sightings is not left to one task: the steps below
  find the same rows for it in time buckets.
* Their ordering is a window partitioned by key **and a time bucket**
  (``bucket_seconds``), so a hot address (a gateway holding a third of all
  rows) is split across many tasks.  The few values that cross a bucket
  boundary (previous MAC, previous second, the latest change) come from a
  small per-(key, bucket) summary that is windowed per key and joined back
  on the same partitioning.  Repeated deliveries are adjacent in that sort
  and are dropped there, which saves a separate deduplication shuffle.
* After ordering, only the first sighting of each second of each run is
  needed (changes, heartbeats and retention candidates are all among them),
  so the throttle works on at most one row per key-second.
* The throttle recurrence (each heartbeat depends on the previous one) takes at most
  one sighting per 8-hour block.  The blocks are sorted in parallel, and one search
  in each finds the next heartbeat (``throttled``).
* Retention can only end a run where the gap to the previous sighting exceeds
  one day minus 8 hours, so the exact test runs on those few candidates only.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from arpledger.config import (DEFAULT_BUCKET_SECONDS, DEFAULT_RETENTION_DAYS, MICROS_PER_SECOND,
                              REFRESH_SECONDS, SECONDS_PER_DAY, SWEEP_SECONDS)
from arpledger.functions.timeutil import epoch_seconds
from arpledger.operators.skew import heavy_keys

KEY = ["ifname", "iptype", "ipaddr"]
NONE = "(none)"
# Smallest retention allowed; bounds which gaps can end a run by retention.
MIN_RETENTION_DAYS = 1
# Sightings of one address that one task follows; those of a busier one are cut into time buckets.
BUSY = 1_000_000
_BIG = 2147483647


def throttled(points: DataFrame, group: list[str], gap: int) -> DataFrame:
    """Greedy throttle: keep each group's first second, then always the first one ``gap`` or more after the last kept.

    ``points`` has the ``group`` columns, ``_ord`` (0 comes before all of 1) and ``s``, whose
    values differ within a group.  Returns the kept rows with ``u_prev``, the second kept before (null for the first).

    Two kept seconds never lie in one block of ``gap`` seconds.  So the seconds are sorted
    block by block in parallel, and a walk over a group's blocks makes one binary search in
    each.  A block holds ``gap`` seconds at most, and no row holds more than one block.
    """
    others = [c for c in points.columns if c not in (*group, "_ord", "s")]
    blocks = points.groupBy(*group, "_ord", F.floor(F.col("s") / gap).alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("s", *others))).alias("_points"))
    turn = F.row_number().over(Window.partitionBy(*group).orderBy("_ord", "_block"))
    blocks = blocks.select(*group, "_ord", "_points", (turn == 1).alias("_begins"))
    point_type = blocks.schema["_points"].dataType.elementType
    schema = StructType([f for f in blocks.schema if f.name not in ("_points", "_begins")]
                        + [StructField("_point", point_type), StructField("u_prev", LongType())])

    def walk(batches):
        last = None
        for batch in batches:
            lists = batch.column("_points")
            points = lists.flatten()
            seconds = points.field("s").to_numpy()
            rows, places, before = [], [], []
            begin = 0
            for row, (size, begins) in enumerate(zip(lists.value_lengths().to_pylist(), batch.column("_begins").to_pylist())):
                end = begin + size
                if begins:
                    last = None
                place = begin if last is None else bisect_left(seconds, last + gap, begin, end)
                if place < end:
                    rows.append(row)
                    places.append(place)
                    before.append(last)
                    last = int(seconds[place])
                begin = end
            kept = batch.select([*group, "_ord"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, points.take(pa.array(places, pa.int64())), pa.array(before, pa.int64())],
                                             schema.names)

    return blocks.mapInArrow(walk, schema).select(*group, "_ord", "_point.*", "u_prev")


def retention_days(monitors: DataFrame) -> DataFrame:
    """``(ifname, days)`` from the monitor table; a null retention means the default."""
    return monitors.select("ifname", F.coalesce(F.col("delete_days"), F.lit(DEFAULT_RETENTION_DAYS)).alias("days"))


def with_days(df: DataFrame, monitors: DataFrame | None) -> DataFrame:
    """Attach each row's retention in days (the monitor table is one row per interface)."""
    if monitors is None:
        return df.withColumn("days", F.lit(DEFAULT_RETENTION_DAYS))
    return df.join(retention_days(monitors), "ifname", "left").withColumn(
        "days", F.coalesce(F.col("days"), F.lit(DEFAULT_RETENTION_DAYS)))


def _order_key() -> Column:
    return F.struct(F.col("_ord"), F.col("ts"), F.col("seq"))


def _with_seeds(obs: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """Sightings with ``_ord`` 1, and the stored state that precedes them with ``_ord`` 0."""
    rows = obs.select(*KEY, "seq", "ts", "hwaddr", F.lit(1).alias("_ord"))
    if seeds is None:
        return rows
    return rows.unionByName(seeds.select(
        *KEY, F.lit(None).cast("long").alias("seq"),
        F.timestamp_micros(F.col("u") * F.lit(MICROS_PER_SECOND)).alias("ts"), "hwaddr", F.lit(0).alias("_ord")))


def ordered(obs: DataFrame, seeds: DataFrame | None = None,
            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Order each key's sightings and mark changes, runs and first sightings per second.

    ``obs`` has ifname, seq, ts, iptype, ipaddr, hwaddr (repeated rows allowed).
    ``seeds`` (optional) has KEY, hwaddr, u and stands for stored state that
    precedes every sighting: a continuing run with last-update time ``u``.

    Returns one row per distinct sighting with ``s`` (epoch second), ``prev_hw``,
    ``prev_s``, ``change``, ``run_start`` (struct of the run's first row),
    ``first_in_second`` and ``_ord`` (0 for a seed row, 1 for a sighting).
    """
    base = _with_seeds(obs, seeds)
    s = epoch_seconds(F.col("ts"))
    base = base.withColumn("s", s).withColumn(
        "_b", F.when(F.col("_ord") == 0, F.lit(-1).cast("long")).otherwise(F.floor(s / bucket_seconds).cast("long")))

    w = Window.partitionBy(*KEY, "_b").orderBy("_ord", "ts", "seq")
    okey = _order_key()
    a = (
        base.withColumn("_prev_seq", F.lag("seq").over(w))
        .withColumn("_prev_hw_b", F.lag("hwaddr").over(w))
        .withColumn("_prev_s_b", F.lag("s").over(w))
        .withColumn("_chg_b", F.col("_prev_hw_b").isNotNull() & (F.col("_prev_hw_b") != F.col("hwaddr")))
        .withColumn("_mark", F.when(F.col("_chg_b"), okey))
        .withColumn("_run_b", F.max("_mark").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    summary = a.groupBy(*KEY, "_b").agg(
        F.min_by("hwaddr", okey).alias("_first_hw"),
        F.min(okey).alias("_first_key"),
        F.max_by("hwaddr", okey).alias("_last_hw"),
        F.max_by("s", okey).alias("_last_s"),
        F.max("_mark").alias("_max_mark"),
    )
    wk = Window.partitionBy(*KEY).orderBy("_b")
    summary = (
        summary.withColumn("_prev_last_hw", F.lag("_last_hw").over(wk))
        .withColumn("_prev_last_s", F.lag("_last_s").over(wk))
        .withColumn("_first_chg", F.col("_prev_last_hw").isNull() | (F.col("_prev_last_hw") != F.col("_first_hw")))
        .withColumn("_eff", F.greatest(F.col("_max_mark"), F.when(F.col("_first_chg"), F.col("_first_key"))))
        .withColumn("_carry", F.max("_eff").over(wk.rowsBetween(Window.unboundedPreceding, -1)))
        .select(*KEY, "_b", "_prev_last_hw", "_prev_last_s", "_first_chg", "_first_key", "_carry")
    )
    j = a.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq"))).join(summary, [*KEY, "_b"])
    first_in_bucket = F.col("_prev_hw_b").isNull()
    prev_hw = F.coalesce(F.col("_prev_hw_b"), F.col("_prev_last_hw"))
    prev_s = F.coalesce(F.col("_prev_s_b"), F.col("_prev_last_s"))
    change = F.when(first_in_bucket, F.col("_first_chg")).otherwise(F.col("_chg_b"))
    run_start = F.greatest(F.col("_run_b"), F.when(F.col("_first_chg"), F.col("_first_key")), F.col("_carry"))
    return j.select(
        *KEY, "seq", "ts", "hwaddr", "s", "_ord",
        prev_hw.alias("prev_hw"), prev_s.alias("prev_s"), change.alias("change"),
        run_start.alias("run_start"),
    ).withColumn("first_in_second", F.col("change") | F.col("prev_s").isNull() | (F.col("prev_s") != F.col("s")))


def _follow(batches):
    """The run beginnings and heartbeats in Arrow batches of sightings sorted by address and time."""
    # A run's rows lie within this many seconds, so that runs can be laid end to end on one time line.
    span = 1 << 40
    last = run = kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        same = np.ones(max(batch.num_rows - 1, 0), bool)
        for name in KEY:
            column = batch.column(name)
            same &= pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        seqs = batch.column("seq")
        copies = same & pc.fill_null(pc.equal(seqs[1:], seqs[:-1]), False).to_numpy(zero_copy_only=False)
        if copies.any():
            batch, same = batch.filter(pa.array(np.r_[True, ~copies])), same[~copies]
        macs, s = batch.column("hwaddr"), batch.column("s").to_numpy()
        begins = np.r_[last is None, ~same | pc.not_equal(macs[1:], macs[:-1]).to_numpy(zero_copy_only=False)]
        line = np.maximum.accumulate(np.cumsum(begins) * span + s)
        # From each row, the next one to keep: the first that is late enough, or the next run's first.
        steps = np.searchsorted(line, line + REFRESH_SECONDS).tolist()
        at = 0 if last is None else max(1, int(np.searchsorted(line, kept + REFRESH_SECONDS)))
        places = []
        while at < len(steps):
            places.append(at)
            at = steps[at]
        found = np.array(places, np.int64)
        before = np.r_[-1 if kept is None else kept, s[found]][:-1]
        # Each row's run, as a place among the rows that begin one; -1 is the run of the batch before.
        starts = np.flatnonzero(begins)
        runs = batch.select(["_ord", "ts", "seq"]).take(pa.array(starts))
        if run is not None:
            runs = pa.Table.from_batches([run, runs]).combine_chunks().to_batches()[0]
        number = np.cumsum(begins) - (run is None)
        run = runs.slice(runs.num_rows - 1)
        change, previous = begins[found], pa.array(found - 1, mask=np.r_[True, ~same][found])
        rows = batch.take(pa.array(found))
        opened = runs.take(pa.array(number[found]))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, macs.take(previous), batch.column("s").take(previous), pa.array(change),
             *opened.columns, pa.array(before, mask=change)],
            [*rows.schema.names, "prev_hw", "prev_s", "change", "run_ord", "run_ts", "run_seq", "u_prev"])
        last, kept = batch.slice(batch.num_rows - 1), int(s[found[-1]]) if len(found) else kept


def run_heartbeats(obs: DataFrame, seeds: DataFrame | None = None, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sightings that begin a run of one MAC or move its last-update time (see :func:`ordered` for the input).

    Has the columns of :func:`ordered` and ``u_prev``, the run's last-update time before (null where it
    begins).  A sighting that comes 8 hours or more after the one before it is always among them.
    """
    busy = heavy_keys(obs, KEY, BUSY).select(KEY).checkpoint()  # a bounded number of addresses
    if busy.isEmpty():
        return _light_heartbeats(obs, seeds)
    parts = [(obs.join(F.broadcast(busy), KEY, how), None if seeds is None else seeds.join(F.broadcast(busy), KEY, how)) for how in ("left_anti", "left_semi")]
    seconds = ordered(*parts[1], bucket_seconds=bucket_seconds).where("first_in_second").drop("first_in_second")
    return _light_heartbeats(*parts[0]).unionByName(throttled(seconds, [*KEY, "run_start"], REFRESH_SECONDS))


def _light_heartbeats(obs: DataFrame, seeds: DataFrame | None) -> DataFrame:
    """:func:`run_heartbeats` of addresses that one task each can follow."""
    rows = _with_seeds(obs, seeds).withColumn("s", epoch_seconds(F.col("ts")))
    rows = rows.repartition(*KEY).sortWithinPartitions(*KEY, "_ord", "ts", "seq")
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    found = rows.mapInArrow(_follow, schema.add("prev_hw", "string").add("prev_s", "long").add("change", "boolean")
                            .add("run_ord", "integer").add("run_ts", "timestamp").add("run_seq", "long").add("u_prev", "long"))
    start = F.struct(F.col("run_ord").alias("_ord"), F.col("run_ts").alias("ts"), F.col("run_seq").alias("seq"))
    return found.withColumn("run_start", start).drop("run_ord", "run_ts", "run_seq")


def detect_changes(obs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """A row for every first sighting of an address and every MAC change (no retention)."""
    return run_heartbeats(obs, bucket_seconds=bucket_seconds).where("change").select(
        "ifname", "seq", "ts", "iptype", "ipaddr", F.col("hwaddr").alias("new_hwaddr"),
        F.coalesce(F.col("prev_hw"), F.lit(NONE)).alias("old_hwaddr"))


def heartbeats(obs: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sightings that move a binding's last-update time under the 8-hour throttle."""
    return run_heartbeats(obs, bucket_seconds=bucket_seconds).select(
        "ifname", "seq", "ts", "iptype", "ipaddr", "hwaddr", F.col("s").alias("utime"))


def sweep_schedule(triggers: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """When retention sweeps run on each interface.

    ``triggers`` has ifname, seq, ts.  The first trigger sweeps; after that, the
    first trigger at least 8 hours after the last sweep.  Per interface only the
    first trigger of each distinct second is kept before.  ``seeds``
    (ifname, sweep_sec) continues a schedule from an earlier slice; the seed
    itself is not output.
    """
    s = epoch_seconds(F.col("ts"))
    per_second = triggers.groupBy("ifname", s.alias("s")).agg(F.min(F.struct("ts", "seq")).alias("_k"))
    points = per_second.select("ifname", F.lit(1).alias("_ord"), "s", "_k.ts", "_k.seq")
    if seeds is not None:
        points = points.unionByName(seeds.select(
            "ifname", F.lit(0).alias("_ord"), F.col("sweep_sec").alias("s"),
            F.timestamp_micros(F.col("sweep_sec") * F.lit(MICROS_PER_SECOND)).alias("ts"), F.lit(None).cast("long").alias("seq")))
    kept = throttled(points, ["ifname"], SWEEP_SECONDS).where("_ord = 1")
    w = Window.partitionBy("ifname").orderBy("s")
    return kept.select("ifname", F.row_number().over(w).alias("sweep_no"), F.col("s").alias("sweep_sec"), "seq", "ts")


def last_sweep_before(df: DataFrame, sweeps: DataFrame) -> DataFrame:
    """Add ``sweep_s``: sweep_sec of the last sweep whose trigger precedes the row's (ts, seq).

    Sweeps are at least 8 hours apart, so each sweep's validity interval is
    exploded over the 8-hour buckets it covers and joined on
    ``(ifname, bucket)``; the open interval after an interface's last sweep
    comes from a one-row-per-interface table.  Both sides stay small.
    """
    bw = SWEEP_SECONDS
    w = Window.partitionBy("ifname").orderBy("sweep_no")
    iv = sweeps.select("ifname", "sweep_sec", F.struct("ts", "seq").alias("_from"),
                       F.lead(F.struct("ts", "seq")).over(w).alias("_to"),
                       F.lead("sweep_sec").over(w).alias("_to_s"))
    closed = iv.where(F.col("_to").isNotNull()).select(
        "ifname", "sweep_sec", "_from", "_to",
        F.explode(F.sequence(F.floor(F.col("sweep_sec") / bw).cast("long"),
                             F.floor(F.col("_to_s") / bw).cast("long"))).alias("_sb"))
    last = iv.where(F.col("_to").isNull()).select(
        "ifname", F.col("sweep_sec").alias("_last_s"), F.col("_from").alias("_last_from"))
    key = F.struct("ts", "seq")
    df = df.withColumn("_sb", F.floor(epoch_seconds(F.col("ts")) / bw).cast("long")).withColumn("_rk", key)
    hit = df.join(closed, (df["ifname"] == closed["ifname"]) & (df["_sb"] == closed["_sb"])
                  & (df["_rk"] > closed["_from"]) & (df["_rk"] <= closed["_to"]), "left").select(
        df["*"], closed["sweep_sec"].alias("_closed_s"))
    hit = hit.join(last, "ifname", "left")
    sweep_s = F.when(F.col("_last_from").isNotNull() & (F.col("_rk") > F.col("_last_from")), F.col("_last_s")).otherwise(
        F.col("_closed_s"))
    return hit.withColumn("sweep_s", sweep_s).drop("_sb", "_rk", "_closed_s", "_last_s", "_last_from")


def _forget_expired(changes: DataFrame, runs: DataFrame, monitors: DataFrame | None, sweeps: DataFrame | None,
                    min_gap: int) -> DataFrame:
    """Changes of MAC, naming no old MAC where retention had removed the address before.

    ``runs`` has the final last-update time of each run; without ``sweeps`` the retention
    counts to the change itself.
    """
    w = Window.partitionBy(*KEY).orderBy("_ord", "ts", "seq")
    ended = changes.withColumn("_before", F.lag("run_start").over(w)).where(
        F.col("_before").isNotNull() & (F.col("s") - F.col("prev_s") > min_gap)).select(*KEY, "run_start", "_before", "ts", "seq", "s")
    ended = with_days(ended.join(runs.select(*KEY, F.col("run_start").alias("_before"), "final_u"), [*KEY, "_before"]), monitors)
    if sweeps is not None:
        ended = last_sweep_before(ended, sweeps)
    ref = F.col("s" if sweeps is None else "sweep_s")
    gone = ended.where(F.col("final_u") <= ref - F.col("days") * SECONDS_PER_DAY).select(*KEY, "run_start", F.lit(True).alias("_gone"))
    return changes.join(gone, [*KEY, "run_start"], "left").withColumn(
        "old_hwaddr", F.when(F.col("_gone"), F.lit(NONE)).otherwise(F.col("old_hwaddr"))).drop("_gone", "prev_s")


def history_runs(obs: DataFrame, monitors: DataFrame | None = None, sweeps: DataFrame | None = None,
                 expiry: str | None = "sweep", seeds: DataFrame | None = None,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS, last_times: DataFrame | None = None) -> DataFrame:
    """History rows, one per run of one MAC on one address, with retention ending runs.

    ``expiry`` is ``"sweep"`` (a run ends when the previous sighting's
    last-update time is at or before the last sweep before this sighting minus
    the retention), ``"eager"`` (the same test against the sighting's own
    second) or ``None``.  ``sweeps`` comes from :func:`sweep_schedule`.
    ``seeds`` continues stored runs (see :func:`ordered`); their rows come
    out with ``_ord`` 0.  ``last_times`` (ifname, last_s) overrides the
    reference time of ``survives`` for eager retention.

    Returns KEY, hwaddr, first_seen, seq, utime, old_hwaddr (the previous
    sighting's MAC, or ``(none)`` for a first sighting or a retention break),
    break_kind, _ord and survives (null when ``expiry`` is None).
    """
    # All rows that can start or end a run are among the heartbeats: a few a day for each address.
    beats = run_heartbeats(obs, seeds, bucket_seconds).checkpoint()
    final = beats.groupBy(*KEY, "run_start").agg(F.max("s").alias("final_u"))

    breaks = beats.where("change").select(
        *KEY, "run_start", "hwaddr", "ts", "seq", "_ord", "s",
        F.coalesce(F.col("prev_hw"), F.lit(NONE)).alias("old_hwaddr"),
        F.lit("change").alias("break_kind"), F.lit(None).cast("long").alias("u_prev"), "prev_s")

    if expiry is not None:
        min_gap = MIN_RETENTION_DAYS * SECONDS_PER_DAY - REFRESH_SECONDS
        cand = with_days(beats.where(~F.col("change") & (F.col("_ord") == 1) & (F.col("s") - F.col("prev_s") > min_gap)), monitors)
        if expiry == "sweep":
            cand = last_sweep_before(cand, sweeps)
            ref = F.col("sweep_s")
        elif expiry == "eager":
            ref = F.col("s")
        else:
            raise ValueError(f"unknown expiry {expiry!r}")
        breaks = _forget_expired(breaks, final, monitors, sweeps, min_gap)
        ret = cand.where(ref.isNotNull() & (F.col("u_prev") <= ref - F.col("days") * SECONDS_PER_DAY))
        breaks = breaks.unionByName(ret.select(
            *KEY, "run_start", "hwaddr", "ts", "seq", "_ord", "s", F.lit(NONE).alias("old_hwaddr"),
            F.lit("retention").alias("break_kind"), "u_prev"))

    else:
        breaks = breaks.drop("prev_s")

    w = Window.partitionBy(*KEY).orderBy("_ord", "ts", "seq")
    runs = (
        breaks.withColumn("_next_run", F.lead("run_start").over(w))
        .withColumn("_next_u", F.lead("u_prev").over(w))
        .join(final, [*KEY, "run_start"])
    )
    utime = F.when(F.col("_next_run") == F.col("run_start"), F.col("_next_u")).otherwise(F.col("final_u"))
    runs = runs.select(*KEY, "hwaddr", F.col("ts").alias("first_seen"), "seq", utime.alias("utime"),
                       "old_hwaddr", "break_kind", "_ord")
    if expiry is None:
        return runs.withColumn("survives", F.lit(None).cast("boolean"))
    if expiry == "sweep":
        ref_times = sweeps.groupBy("ifname").agg(F.max("sweep_sec").alias("_L"))
    else:
        ref_times = last_times.select("ifname", F.col("last_s").alias("_L"))
    runs = with_days(runs.join(ref_times, "ifname", "left"), monitors)
    survives = F.coalesce(F.col("utime") > F.col("_L") - F.col("days") * SECONDS_PER_DAY, F.lit(True))
    return runs.withColumn("survives", survives).drop("_L", "days")


def continue_runs(obs: DataFrame, state: DataFrame, sweeps: list[Row], days: dict[str, int]) -> DataFrame:
    """Follow stored runs through the sightings of a short later period, with sweep retention.

    ``state`` has the open run of each address (KEY, hwaddr, first_seen, seq, utime), ``sweeps`` the
    sweeps (ifname, sweep_sec, us, seq) up to the period's end, and ``days`` the retention of interfaces.
    Returns the runs that ``ended`` and those still ``open``, as named in ``kind``.

    One sort puts each address's sightings behind its open run.  A run can only begin where the
    MAC changes or after a long gap; in between, one search finds each heartbeat.
    """
    seeds = state.select(*KEY, "hwaddr", F.unix_micros("first_seen").alias("us"), "seq", "utime")
    rows = seeds.unionByName(obs.select(*KEY, "hwaddr", F.unix_micros("ts").alias("us"), "seq"), allowMissingColumns=True)
    rows = rows.repartition(*KEY).sortWithinPartitions(*KEY, F.col("utime").asc_nulls_last(), "us", "seq")
    min_gap = MIN_RETENTION_DAYS * SECONDS_PER_DAY - REFRESH_SECONDS
    swept: dict[str, tuple[list, list]] = {}
    for r in sorted(sweeps, key=lambda r: r.sweep_sec):
        triggers, seconds = swept.setdefault(r.ifname, ([], []))
        triggers.append((r.us, -1 if r.seq is None else r.seq))
        seconds.append(r.sweep_sec)

    def expired(ifname, us, seq, utime):
        triggers, seconds = swept.get(ifname, ((), ()))
        before = bisect_left(triggers, (us, seq))
        return before > 0 and utime <= seconds[before - 1] - days.get(ifname, DEFAULT_RETENTION_DAYS) * SECONDS_PER_DAY

    def follow(batches):
        key, run, last = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            us, seqs = batch.column("us").to_numpy(), batch.column("seq").to_numpy()
            stored = batch.column("utime").is_valid().to_numpy(zero_copy_only=False)
            seconds = np.where(stored, batch.column("utime").fill_null(0).to_numpy(), us // MICROS_PER_SECOND)
            gaps = np.diff(seconds, prepend=last)
            begins = stored | (gaps > min_gap)
            begins[0] = True
            begins[1:] |= stored[:-1]
            for name in (*KEY, "hwaddr"):
                values = batch.column(name)
                begins[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
            places = np.flatnonzero(begins)
            found = []
            named = zip(*(batch.column(name).take(pa.array(places)).to_pylist() for name in (*KEY, "hwaddr")))
            for place, end, (*address, mac) in zip(places.tolist(), [*places[1:].tolist(), len(us)], named):
                if address != key:
                    if run:
                        found.append(("open", *key, *run))
                    key, run = address, None
                at, seq = int(us[place]), int(seqs[place])
                if run and (run[0] != mac or gaps[place] > min_gap and expired(key[0], at, seq, run[3])):
                    found.append(("ended", *key, *run))
                    run = None
                run = run or (mac, at, seq, int(seconds[place]))
                while (place := bisect_left(seconds, run[3] + REFRESH_SECONDS, place, end)) < end:
                    run = *run[:3], int(seconds[place])
            last = int(seconds[-1])
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], arrow)
        if run:
            yield pa.RecordBatch.from_pylist([dict(zip(names, ("open", *key, *run)))], arrow)

    names = ["kind", *KEY, "hwaddr", "us", "seq", "utime"]
    types = {"iptype": pa.int32(), "us": pa.int64(), "seq": pa.int64(), "utime": pa.int64()}
    arrow = pa.schema([(name, types.get(name, pa.string())) for name in names])
    runs = rows.mapInArrow(follow, "kind string, ifname string, iptype int, ipaddr string, hwaddr string, us bigint, seq bigint, utime bigint")
    return runs.withColumn("first_seen", F.timestamp_micros("us")).drop("us")


def last_sighting_seconds(obs: DataFrame) -> DataFrame:
    """(ifname, last_s): floor of ts of each interface's last sighting by (ts, seq)."""
    return obs.groupBy("ifname").agg(F.max(F.struct("ts", "seq")).alias("_k")).select(
        "ifname", epoch_seconds(F.col("_k.ts")).alias("last_s"))


def build_history(obs: DataFrame, triggers: DataFrame, monitors: DataFrame | None,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """History with sweep retention; ``triggers`` are the frames that can run a sweep."""
    runs = history_runs(obs, monitors, sweep_schedule(triggers), "sweep", bucket_seconds=bucket_seconds)
    return runs.select(*KEY, "hwaddr", "first_seen", "seq", "utime", "survives")


def build_history_eager(obs: DataFrame, monitors: DataFrame | None,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """History with eager retention: an address idle past retention is new at its next sighting."""
    runs = history_runs(obs, monitors, None, "eager", bucket_seconds=bucket_seconds,
                        last_times=last_sighting_seconds(obs))
    return runs.select(*KEY, "hwaddr", "first_seen", "seq", "utime", "survives")
