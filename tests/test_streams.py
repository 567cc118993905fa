"""Streaming jobs give the same result however the frames land."""

import pickle
import random
import shutil
from datetime import datetime, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arpledger.operators import decode
from arpledger.plans import streams, watch
from arpledger.schemas import TABLES
from arpledger.sources.tables import read_table
from arpledger.streaming import repeats, tracker
from helpers import frames_df
from test_sessions import arp


@pytest.fixture(scope="module")
def landings(spark, data_root, tmp_path_factory):
    """The short full-rate captures as one file, and as many files that land in reverse order."""
    folder, root = f"{data_root}/sf0.001", tmp_path_factory.mktemp("landings")
    frames = spark.read.parquet(f"{folder}/trace_frames.parquet")
    frames.coalesce(1).write.parquet(str(root / "one"))
    (root / "many").mkdir()
    for i in range(4):
        frames.withColumn("part", F.ntile(4).over(streams.tracker.Window.orderBy(F.desc("seq")))).where(F.col("part") == i + 1).drop(
            "part").orderBy(F.rand(1)).coalesce(1).write.parquet(str(root / f"part{i}"))
    return folder, root


def model(frames, days=None, order="seq"):
    """The rules applied one sighting at a time, in arrival order or by packet time (``us``)."""
    rows = decode.observations(decode.cut_frames(frames)).withColumn("us", F.unix_micros("ts")).collect()
    current, events = {}, set()
    for r in sorted(rows, key=lambda r: (r.ifname, r[order], r.seq)):
        key, s = (r.ifname, r.iptype, r.ipaddr), r.us // 1_000_000
        cur = current.get(key)
        if days is not None and cur and cur[3] <= s - days.get(r.ifname, 30) * 86400:
            cur = None
        if cur is None:
            current[key] = [r.hwaddr, r.us, r.seq, s]
            events.add((r.ifname, r.seq, "new", r.hwaddr, "(none)", s))
        elif cur[0] == r.hwaddr:
            if s >= cur[3] + 28800:
                cur[3] = s
                events.add((r.ifname, r.seq, "refreshed", r.hwaddr, r.hwaddr, s))
        else:
            events.add((r.ifname, r.seq, "changed", r.hwaddr, cur[0], s))
            if (r.us, r.seq) > (cur[1], cur[2]):
                current[key] = [r.hwaddr, r.us, r.seq, s]
    return events, {(*k, *v) for k, v in current.items()}


def flat(events):
    return [(r.ifname, r.seq, r.kind, r.hwaddr, r.old_hwaddr, r.utime) for r in events.collect()]


def land(root, into, part):
    for file in (root / f"part{part}").glob("*.parquet"):
        shutil.copy(file, into / f"{part}-{file.name}")


def test_events_do_not_depend_on_files_batches_or_restarts(spark, landings, tmp_path):
    folder, root = landings
    frames = spark.read.parquet(str(root / "one"))
    events, current = model(frames)
    assert sorted(flat(streams.track_bindings(spark, folder, source=str(root / "one")))) == sorted(events)
    into = tmp_path / "landing"
    into.mkdir()
    for part in range(4):  # later seqs first, one batch each, the run stopped and resumed in between
        land(root, into, part)
        found = streams.track_bindings(spark, folder, str(tmp_path / "run"), str(into))
        rejects = streams.stream_reject_counts(spark, folder, str(tmp_path / "rejects"), str(into))
    assert sorted(flat(found)) == sorted(events)
    state = streams.stream_current_bindings(spark, folder, source=str(into), max_files_per_trigger=1).withColumn("us", F.unix_micros("first_seen"))
    assert {(r.ifname, r.iptype, r.ipaddr, r.hwaddr, r.us, r.seq, r.utime) for r in state.collect()} == current
    refused = decode.keep(decode.decode(decode.cut_frames(frames.dropDuplicates(["ifname", "seq"]))), F.col("reason").isNotNull())
    assert {tuple(r) for r in rejects.collect()} == {tuple(r) for r in refused.groupBy("ifname", "reason").count().collect()}


def test_alerts_with_retention_do_not_depend_on_batches(spark, landings, tmp_path):
    folder, root = landings
    days = {r.ifname: r.delete_days or 30 for r in read_table(spark, folder, "monitors").collect()}
    events, _ = model(spark.read.parquet(str(root / "one")), days)
    into = tmp_path / "landing"
    into.mkdir()
    for part in range(4):
        land(root, into, part)
    found = streams.stream_alerts(spark, folder, str(tmp_path / "run"), str(into), max_files_per_trigger=1).collect()
    assert sorted((r.ifname, r.seq, r.new_hwaddr, r.old_hwaddr) for r in found) == sorted(
        (i, q, h, o) for i, q, k, h, o, _ in events if k != "refreshed")


def history_model(frames, stored, days):
    """Events and the history store, one sighting at a time; rows are [first_seen, seq, hwaddr, utime]."""
    held, events, last = {}, set(), {}
    for key, row in stored:
        held.setdefault(key, []).append(list(row))
    for r in sorted(decode.observations(frames).withColumn("us", F.unix_micros("ts")).collect(), key=lambda r: (r.ifname, r.seq)):
        key, s, keep = (r.ifname, r.iptype, r.ipaddr), r.us // 1_000_000, days.get(r.ifname, 30) * 86400
        last[r.ifname] = max(s, last.get(r.ifname, 0))
        rows = held.setdefault(key, [])
        if rows and max(rows)[3] <= s - keep:
            rows.clear()
        cur = max(rows, default=None)
        if cur and cur[2] == r.hwaddr:
            cur[3] = s if s >= cur[3] + 28800 else cur[3]
        else:
            events.add((r.ifname, r.seq, r.hwaddr, cur[2] if cur else "(none)"))
            rows.append([r.us, r.seq, r.hwaddr, s])
    return events, sorted((*k, *row) for k, rows in held.items() for row in rows
                          if k[0] not in last or row[3] > last[k[0]] - days.get(k[0], 30) * 86400)


def test_watch_and_store_start_from_history(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    days = {r.ifname: r.delete_days or 30 for r in read_table(spark, folder, "monitors").collect()}
    frames = streams.filters.scope_filter(streams.filters.discovery_filter(decode.cut_frames(read_table(spark, folder, "frames"))),
                                          read_table(spark, folder, "scope_rules"))
    stored = {((r.ifname, r.iptype, r.ipaddr), (r.sec * 1_000_000 + r.usec, -1, r.hwaddr, r.utime)) for r in read_table(spark, folder, "ipmap").collect()}
    events, rows = history_model(frames, stored, days)
    source = str(tmp_path / "landing")
    spark.read.parquet(f"{folder}/frames.parquet").repartition(2).write.parquet(source)
    store = streams.live_history(spark, folder, str(tmp_path / "run"), source, 1).withColumn("us", F.unix_micros("first_seen"))
    assert sorted((r.ifname, r.iptype, r.ipaddr, r.us, -1 if r.seq is None else r.seq, r.hwaddr, r.utime) for r in store.collect()) == rows
    alerts = streams.resume_watch(spark, folder, source=source)
    assert {(r.ifname, r.seq, r.new_hwaddr, r.old_hwaddr) for r in alerts.collect()} == events


def sighting_events(sightings):
    """The rules on ``(ipaddr, seq, hwaddr, ts)``, one sighting at a time."""
    current, events = {}, []
    for address, seq, mac, ts in sorted(sightings, key=lambda r: r[1]):
        cur, s = current.get(address), ts.replace(microsecond=0)
        if cur is None:
            events.append((seq, "new", mac, "(none)"))
            current[address] = [ts, seq, mac, s]
        elif cur[2] == mac:
            if s >= cur[3] + timedelta(hours=8):
                cur[3] = s
                events.append((seq, "refreshed", mac, mac))
        else:
            events.append((seq, "changed", mac, cur[2]))
            current[address] = max(cur, [ts, seq, mac, s])
    return events


SIGHTING = "ifname string, seq long, ts timestamp, iptype int, ipaddr string, hwaddr string"


def follow(spark, folder, days=None, late_days=60):
    """Track what has landed in ``folder``/landing since the last call."""
    stream = spark.readStream.schema(SIGHTING).parquet(str(folder / "landing"))
    streams._run(tracker.track(stream, str(folder), days, late_days), str(folder), tracker.store_changes(str(folder)))


@pytest.mark.parametrize("batches", [1, 3])
def test_late_sightings_around_a_change_all_count(spark, tmp_path, monkeypatch, batches):
    monkeypatch.setattr(tracker, "PART", 40)
    noon = datetime(2024, 5, 1, 12)
    late = [("A", 0), ("B", -3600), ("B", -3660), ("A", 60)]
    close = [("A", 0.5), ("B", 0.2), ("B", 0.7), ("B", 0.8), ("A", 0.6)]
    rng = random.Random(1)
    mixed = [(rng.choice("AAAB") if i % 50 > 30 else "A", rng.choice([i, i, i - 5, i + 0.25, i * 900])) for i in range(300)]
    rows = [(name, mac, noon + timedelta(seconds=at)) for name, seen in (("late", late), ("close", close), ("mixed", mixed)) for mac, at in seen]
    rows = [(name, seq, mac, ts) for seq, (name, mac, ts) in enumerate(rows)]
    for batch in range(batches):
        spark.createDataFrame([("eth0", seq, ts, 4, name, mac) for name, seq, mac, ts in rows if seq * batches // len(rows) == batch],
                              SIGHTING).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        follow(spark, tmp_path)
    found = tracker.valid_events(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.kind, r.hwaddr, r.old_hwaddr) for r in found] == sighting_events(rows)


def test_sightings_landing_in_any_order_change_only_what_they_must(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tracker, "PART", 7)
    rng, noon = random.Random(2), datetime(2024, 5, 1, 12)
    rows = [(f"10.0.0.{seq % 3}", seq, rng.choice("AAAAAB"), noon + timedelta(minutes=seq * rng.choice([1, 10, 10]))) for seq in range(240)]
    landed, withdrawn = set(), 0
    for part in (range(100, 200), range(0, 100, 2), range(150, 240), range(1, 100, 2)):
        landed |= set(part)
        spark.createDataFrame([("eth0", seq, ts, 4, ip, mac) for ip, seq, mac, ts in rows if seq in part], SIGHTING).coalesce(1).write.mode(
            "append").parquet(str(tmp_path / "landing"))
        follow(spark, tmp_path)
        found = tracker.valid_events(spark, str(tmp_path)).orderBy("seq").collect()
        assert [(r.seq, r.kind, r.hwaddr, r.old_hwaddr) for r in found] == sighting_events([r for r in rows if r[1] in landed])
    changes = spark.read.schema(f"{tracker.OUTPUT}, batch bigint").parquet(str(tmp_path / "events")).where("sign != 0")
    assert 0 < changes.where("sign = -1").count() < changes.where("sign = 1").count() / 2


def test_state_of_idle_addresses_is_freed_and_their_return_is_new(spark, tmp_path):
    start, days = datetime(2024, 5, 1), spark.createDataFrame([("eth0", 2)], "ifname string, days int")
    sizes = []
    for day in range(0, 12, 2):
        # Ten addresses that are seen on one day only, one that stays, and one that returns on day 8.
        seen = [f"10.0.{day}.{i}" for i in range(10)] + ["10.1.0.1"] * 3 + ["10.1.0.2"] * (day in (0, 8))
        spark.createDataFrame([("eth0", day * 100 + i, start + timedelta(days=day, minutes=i), 4, ip, "A") for i, ip in enumerate(seen)],
                              SIGHTING).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        follow(spark, tmp_path, days, late_days=1)
        state = spark.read.format("statestore").option("stateVarName", "tip").load(str(tmp_path / "checkpoint"))
        sizes.append(state.count())
    assert max(sizes) <= 22  # of 62 addresses seen: those of the last two days, and the two others
    events = tracker.valid_events(spark, str(tmp_path))
    assert events.where("ipaddr = '10.1.0.2'").select("kind", "old_hwaddr").collect() == [("new", "(none)")] * 2
    assert events.where("kind = 'new'").count() == 10 * 6 + 2 + 6


def test_many_addresses_share_their_state(spark, tmp_path):
    noon = datetime(2024, 5, 1, 12)
    rows = [("eth0", seq, noon + timedelta(seconds=seq), 4, f"10.0.{seq % 1000}.1", "AB"[seq // 1000]) for seq in range(2000)]
    for part in (rows[500:], rows[:500]):
        spark.createDataFrame(part, SIGHTING).coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        follow(spark, tmp_path)
    state = spark.read.format("statestore").option("stateVarName", "tip").load(str(tmp_path / "checkpoint"))
    assert state.agg(F.sum("value.addresses")).first()[0] == 1000 and state.count() <= tracker.SLOTS
    found = tracker.valid_events(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r.seq, r.kind, r.hwaddr, r.old_hwaddr) for r in found] == sighting_events([(ip, seq, mac, ts) for _, seq, ts, _, ip, mac in rows])


class SlotState(dict):
    """The state of one slot, held in memory."""

    getValueState = getMapState = lambda self, name, *_: self.setdefault(name, SlotState())
    update = lambda self, value: self.__setitem__((), value)
    updateValue = dict.__setitem__
    getValue = dict.__getitem__
    removeKey = dict.__delitem__

    def get(self):
        return super().get(())


def test_sightings_reach_the_state_packed(monkeypatch):
    monkeypatch.setattr(tracker, "PACKED", 4000)
    sightings = [(f"vlan{i % 2}", i % 3, f"4 10.0.{i % 2}.{i % 3}", i, i * 7, f"02:00:00:00:00:0{i % 5}") for i in range(6000)]
    columns = ["ifname", "slot", "address", "seq", "us", "hwaddr"]
    table = pa.table(dict(zip(columns, map(list, zip(*sightings))))).cast(pa.schema(
        [("ifname", pa.string()), ("slot", pa.int32()), ("address", pa.string()), ("seq", pa.int64()), ("us", pa.int64()), ("hwaddr", pa.string())]))
    rows = [r for batch in tracker.pack_sightings(table.to_batches(1000)) for r in batch.to_pylist()]
    assert len(rows) == 2 * 6
    found = []
    for r in rows:
        (name, names), seq, us, (mac, macs) = pickle.loads(r["sightings"])
        found += [(r["ifname"], r["slot"], names[n], int(s), int(t), macs[m]) for n, s, t, m in zip(name, seq, us, mac)]
    assert sorted(found) == sorted(sightings)


@pytest.mark.parametrize("seed", range(4))
def test_busy_addresses_are_followed_in_steps(monkeypatch, seed):
    monkeypatch.setattr(tracker, "PART", 7)
    monkeypatch.setattr(tracker, "STEP", 20)
    rng, noon = random.Random(seed), datetime(2024, 5, 1, 12)
    rows = [(f"10.0.0.{rng.choice([1, 1, 1, 2, 3])}", seq, rng.choice("AAAAAB"), noon + timedelta(minutes=seq * rng.choice([1, 10, 10]))) for seq in range(600)]
    follower, state, events = tracker.BindingTracker(False), SlotState(), {}
    follower.init(state)
    landed = rng.sample(rows, 250)
    for batch in (landed, [r for r in rows if r not in landed and r[1] < 400] + landed[:50], [r for r in rows if r[1] >= 400]):
        df = pd.DataFrame([(f"4 {ip}", seq, (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1), mac, 30) for ip, seq, mac, ts in rng.sample(batch, len(batch))],
                          columns=["address", "seq", "us", "hwaddr", "days"])
        for found in follower.handleInputRows(("eth0", 0), iter([df[:100], df[100:]]), SimpleNamespace(getCurrentWatermarkInMs=lambda: 0)):
            for r in found[found.sign != 0].itertuples():
                event = r.seq, r.kind, r.hwaddr, r.old_hwaddr, r.utime
                events[event] = events.get(event, 0) + r.sign
    assert set(events.values()) <= {0, 1}
    assert sorted(e[:4] for e, sign in events.items() if sign) == sighting_events(rows)
    assert all(len(tracker.pickle.loads(tracker.zlib.decompress(held))[1]) <= 7 for held, in state["parts"].values())


def test_seen_frames_are_merged_ranges():
    rng = random.Random(3)
    ranges, seen = np.empty((0, 2), np.int64), set()
    order = list(range(2000))
    rng.shuffle(order)
    for i in range(0, 2000, 100):
        seqs = sorted({*order[i:i + 100], *rng.sample(order, 50)})
        new, ranges = repeats.add_to_ranges(ranges, np.array(seqs))
        assert [s for s, n in zip(seqs, new) if n] == sorted(set(seqs) - seen)
        seen |= set(seqs)
        assert {s for first, last in ranges.tolist() for s in range(first, last + 1)} == seen
    assert ranges.tolist() == [[0, 1999]]


def test_alerts_proved_wrong_by_late_frames_are_withdrawn(spark, landings, tmp_path):
    folder, root = landings
    into = tmp_path / "landing"
    into.mkdir()
    for part in range(4):  # later seqs first
        land(root, into, part)
        found = streams.stream_alerts(spark, folder, str(tmp_path / "run"), str(into))
    name = lambda df: [(r.ifname, r.seq, r.new_hwaddr, r.old_hwaddr) for r in df.collect()]
    sent, withdrawn = (name(spark.read.parquet(str(tmp_path / "run" / "outbox" / kind))) for kind in ("alerts", "withdrawals"))
    assert withdrawn and sorted(sent) == sorted(withdrawn + name(found))


def test_corrections_turn_live_alerts_into_true_ones(spark, tmp_path):
    folder, root, rng = str(tmp_path / "tables"), str(tmp_path / "run"), random.Random(4)
    # Frames made up for the test: on eth0 and eth1 many come late, on eth2 none.
    rows = [(f"eth{i}", n, 3600 * (n + (rng.randrange(-12, 12) if i < 2 else 0)), arp(rng.choice([1, 1, 1, 2]), rng.randrange(2, 5)))
            for i in range(3) for n in range(100)]
    monitors = [{"ifname": "eth0", "notify": True, "delete_days": 1}, {"ifname": "eth1", "notify": False}, {"ifname": "eth2", "notify": True}]
    frames_df(spark, rows).write.parquet(f"{folder}/frames.parquet")
    for name, held in (("monitors", monitors), ("scope_rules", [])):
        spark.createDataFrame(held, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    live, true = ({(i, q): (h, o) for i, q, k, h, o, _ in model(frames_df(spark, rows), {"eth0": 1}, order)[0] if k != "refreshed"} for order in ("seq", "us"))
    found = watch.alert_corrections(spark, folder, root).collect()
    assert {r.correction for r in found} == {"withdrawn", "missed", "changed"} and {r.ifname for r in found} == {"eth0", "eth1"}
    for r in found:
        at, new, old = (r.ifname, r.seq), r.new_hwaddr, r.live_old_hwaddr
        assert live.pop(at, None) == (None if r.correction == "missed" else (new, old))
        if r.correction != "withdrawn":
            live[at] = new, r.true_old_hwaddr
    assert live == true

    watch.alert_corrections(spark, folder, root)  # a second run has nothing to add
    sent = spark.read.parquet(f"{root}/outbox").collect()
    assert sorted((r.ifname, r.seq) for r in sent) == sorted((r.ifname, r.seq) for r in found if r.ifname == "eth0")
