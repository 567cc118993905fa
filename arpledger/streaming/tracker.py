"""Binding tracking in keyed stream state, in arrival order per interface.

Events: ``new`` (no binding), ``changed`` (another MAC; the new row becomes
current only if it is newer by (first_seen, seq), so a late frame does not
displace the current binding) and ``refreshed`` (same MAC, 8 hours or more
after the last update).  With retention, a binding idle past the interface's
retention is forgotten before the sighting takes effect.

Files may land late, in any order and more than once.  The state of an address has its binding and
its recent sightings, in parts of ``PART`` sightings that each start with the binding before
them.  A sighting that follows all others costs one step.  A late one is put in its place, and
the rules are applied again from its part on until the binding is the one that was there
before; what that changes goes out as withdrawn and added events.  So the result does not
depend on how frames are cut into files and batches.

The addresses of an interface are dealt over ``SLOTS`` slots.  A batch reads and writes the bindings and last
parts of a slot in one go, and only those slots that it has addresses in.  Sightings travel there packed
(``pack_sightings``), since Spark hands rows to keyed state one by one, which costs more than following them.

State is freed by packet time.  The stream's clock is its newest packet time less ``late_days``.
Parts older than the clock are dropped, and with retention an address is forgotten once it has been idle
past it by that clock.  A frame that lands later than that still counts, but
nothing from before what is still held is compared with it.

Below ``root``, ``events`` holds the output of each batch, so that a replayed batch overwrites its
own, and ``stored`` the history that the run started from.
"""

from __future__ import annotations

import pickle
import zlib
from bisect import bisect_right
from typing import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from arpledger.config import DEFAULT_RETENTION_DAYS, MICROS_PER_SECOND, REFRESH_SECONDS, SECONDS_PER_DAY
from arpledger.functions.timeutil import epoch_seconds
from arpledger.sources.snapshots import path_exists

KEY = ["ifname", "iptype", "ipaddr"]
NONE = "(none)"
EVENT_COLUMNS = ["ifname", "seq", "ts", "iptype", "ipaddr", "kind", "hwaddr", "old_hwaddr", "utime"]
# ``sign`` is 1 for an event, -1 for one that is withdrawn, and 0 for the binding after the batch (kind ``current``).
OUTPUT = ("ifname string, iptype int, ipaddr string, seq bigint, us bigint, kind string, hwaddr string, old_hwaddr string, "
          "utime bigint, sign int, last bigint")
OUTPUT_COLUMNS = [c.split()[0] for c in OUTPUT.split(", ")]
STORED = "ifname string, iptype int, ipaddr string, hwaddr string, first_seen timestamp, utime bigint"
# Sightings in one part of an address's state.
PART = 1000
# How many sightings of an address are followed at a time.
STEP = 100 * PART
# The addresses of an interface share this many groups of state, so that reading and writing it costs little for each address.
SLOTS = 128
# How many sightings a task packs at a time.
PACKED = 1 << 18
# How many days of packet time a file may land after newer ones and still be put in its exact place.
LATE_DAYS = 60


def apply_rules(binding: tuple | None, sightings: list[tuple], keep: int | None) -> tuple[tuple | None, list[tuple]]:
    """Binding after ``sightings`` (seq, microseconds, MAC), and their events.

    A binding is (first microseconds, seq, MAC, last update); ``keep`` is the retention in seconds.
    """
    events = []
    for seq, us, mac in sightings:
        s = us // MICROS_PER_SECOND
        if keep is not None and binding and binding[3] <= s - keep:
            binding = None
        if binding is None:
            events.append((seq, us, "new", mac, NONE, s))
            binding = us, seq, mac, s
        elif binding[2] == mac:
            if s >= binding[3] + REFRESH_SECONDS:
                events.append((seq, us, "refreshed", mac, mac, s))
                binding = *binding[:3], s
        else:
            events.append((seq, us, "changed", mac, binding[2], s))
            if (us, seq) > binding[:2]:
                binding = us, seq, mac, s
    return binding, events


def split_parts(before: tuple | None, sightings: list[tuple], keep: int | None) -> Iterator[tuple[tuple[int, int], tuple]]:
    """Cut an address's sightings into parts: the name of each (first seq, newest packet time), and what it holds."""
    for i in range(0, len(sightings), PART):
        held = sightings[i:i + PART]
        yield (held[0][0], max(us for _, us, _ in held)), (before, held)
        if i + PART < len(sightings):
            before, _ = apply_rules(before, held, keep)


def numbered(codes: np.ndarray, distinct: Iterable[str], numbers: dict[str, int]) -> np.ndarray:
    """A number for each value, given by its place in ``distinct``; ``numbers`` has those given before and takes up new ones."""
    return np.array([numbers.setdefault(v, len(numbers)) for v in distinct], np.int32)[codes]


def pack_sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sightings (ifname, slot, address, seq, us, hwaddr) into one row for each slot and ``PACKED`` sightings or so.

    ``sightings`` has what :meth:`BindingTracker.sightings` gives.
    """
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= PACKED:
            yield _pack(held)
            held, size = [], 0
    if size:
        yield _pack(held)


def _pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    ifname, address, hwaddr = (rows.column(c).dictionary_encode("encode") for c in ("ifname", "address", "hwaddr"))
    # One number for slot and address sorts much faster than two keys.
    both = (ifname.indices.to_numpy().astype(np.int64) * SLOTS + rows.column("slot").to_numpy()) * len(address.dictionary) + address.indices.to_numpy()
    order = np.argsort(both)
    slot, name = np.divmod(both[order], len(address.dictionary))
    seq, us, mac = (column.to_numpy()[order] for column in (rows.column("seq"), rows.column("us"), hwaddr.indices))
    begins = np.r_[True, np.diff(slot) != 0]
    first = begins | np.r_[True, np.diff(name) != 0]
    number = np.cumsum(first) - 1
    names, macs = (a.dictionary.to_numpy(zero_copy_only=False) for a in (address, hwaddr))
    names = names[name[first]]
    starts = np.flatnonzero(begins)
    packed = []
    for i, end in zip(starts.tolist(), [*starts[1:].tolist(), len(slot)]):
        used, place = np.unique(mac[i:end], return_inverse=True)
        packed.append(pickle.dumps((((number[i:end] - number[i]).astype(np.int32), names[number[i]:number[end - 1] + 1].tolist()),
                                    seq[i:end], us[i:end], (place.astype(np.int32), macs[used].tolist()))))
    at = pa.array(order[starts])
    return pa.RecordBatch.from_arrays([rows.column("ifname").take(at), rows.column("slot").take(at), pa.array(packed, pa.binary())],
                                      ["ifname", "slot", "sightings"])


class BindingTracker(StatefulProcessor):
    """Keeps the binding and the recent sightings of each address in a slot."""

    def __init__(self, retention: bool):
        self.retention = retention

    def init(self, handle) -> None:
        self.handle = handle
        # ``held`` maps each address to its binding, its greatest seq, its newest packet time, the names of its
        # parts, and what the last of them holds.  The map ``parts`` has the others.
        self.tip = handle.getValueState("tip", "addresses int, days int, timer bigint, held binary")
        self.parts = handle.getMapState("parts", "address string, start bigint", "held binary")

    def _read(self) -> tuple[dict[str, tuple], int | None]:
        """The addresses of the slot, and when its next timer runs."""
        tip = self.tip.get()
        return (pickle.loads(zlib.decompress(tip[3])), tip[2]) if tip else ({}, None)

    def _write(self, held: dict[str, tuple], timer: int | None, days: int) -> None:
        """Store the addresses, with a timer for when the first of them can be forgotten."""
        if not held:
            self.tip.clear()
            return
        if self.retention:
            due = min(self._forget_at(binding[3], last, days) for binding, _, last, _, _ in held.values())
            if timer is None or due < timer:
                self.handle.registerTimer(due)
                timer = due
        self.tip.update((len(held), days, timer, zlib.compress(pickle.dumps(held), 1)))

    def _save(self, address: str, name: tuple[int, int], part: tuple) -> None:
        self.parts.updateValue((address, name[0]), (zlib.compress(pickle.dumps(part), 1),))

    def _forget_at(self, utime: int, last: int, days: int) -> int:
        """Packet time in milliseconds from which on any sighting of the address is a new one."""
        return (max(utime, last // MICROS_PER_SECOND + 1) + days * SECONDS_PER_DAY) * 1000

    def handleInitialState(self, key, initialState, timerValues) -> None:
        held, timer = self._read()
        for r in initialState.itertuples():
            first = int(r.first)
            held[r.address] = (first, -1, r.hwaddr, int(r.utime)), -1, first, [], None
        self._write(held, timer, int(initialState.days.iloc[0]))

    def sightings(self, df: pd.DataFrame) -> Iterator[tuple]:
        """Addresses, seqs, times and MACs of the sightings in ``df``; addresses and MACs as places and distinct values."""
        yield pd.factorize(df.address), df.seq.to_numpy(), df.us.to_numpy(), pd.factorize(df.hwaddr)

    def handleInputRows(self, key, rows, timerValues):
        addresses, macs, columns = {}, {}, [[], [], [], []]
        for df in rows:
            days = int(df.days.iloc[0])
            for address, seq, us, mac in self.sightings(df):
                for column, values in zip(columns, (numbered(*address, addresses), seq, us, numbered(*mac, macs))):
                    column.append(values)
        # Only a step's sightings become Python objects at a time, as one address can have most of a batch.
        address, seq, us, mac = (np.concatenate(columns.pop(0)) for _ in range(4))
        order = np.lexsort((seq, address))
        order = order[np.r_[True, (np.diff(seq[order]) != 0) | (np.diff(address[order]) != 0)]]
        ends = np.searchsorted(address[order], np.arange(len(addresses)), "right").tolist()
        macs, keep = list(macs), days * SECONDS_PER_DAY if self.retention else None
        held, timer = self._read()
        found, begin = [], 0
        for name, end in zip(addresses, ends):
            binding, reach, last, parts, newest = held.get(name, (None, -1, 0, [], None))
            newest, changes = newest and pickle.loads(newest), {}
            for i in range(begin, end, STEP):
                at = order[i:min(i + STEP, end)]
                fresh = list(zip(seq[at].tolist(), us[at].tolist(), [macs[m] for m in mac[at].tolist()]))
                follow = self._append if fresh[0][0] > reach else self._insert
                binding, events, newest = follow(name, fresh, binding, parts, newest, keep)
                for event, sign in events:
                    changes[event] = changes.get(event, 0) + sign
                reach, last = max(reach, fresh[-1][0]), max(last, int(us[at].max()))
            begin = end
            while len(parts) > 1 and parts[0][1] < timerValues.getCurrentWatermarkInMs() * 1000:
                self.parts.removeKey((name, parts.pop(0)[0]))
            held[name] = binding, reach, last, parts, pickle.dumps(newest)
            iptype, ipaddr = name.split(" ", 1)
            place = key[0], int(iptype), ipaddr
            found += [(*place, *event, sign, last) for event, sign in changes.items() if sign]
            found.append((*place, binding[1], binding[0], "current", binding[2], None, binding[3], 0, last))
            if len(found) >= STEP:
                yield pd.DataFrame(found, columns=OUTPUT_COLUMNS)
                found = []
        self._write(held, timer, days)
        if found:
            yield pd.DataFrame(found, columns=OUTPUT_COLUMNS)

    def _append(self, address: str, fresh: list[tuple], binding: tuple | None, parts: list[tuple[int, int]], newest: tuple | None, keep: int | None):
        """Add sightings that follow all others: the binding after them, their events, and the last part.  Adds to ``parts``."""
        (before, held), events, i = newest or (binding, []), [], 0
        while i < len(fresh):
            if len(held) >= PART:
                self._save(address, parts[-1], (before, held))
                before, held = binding, []
            if not held:
                parts.append(fresh[i][:2])
            taken = fresh[i:i + PART - len(held)]
            binding, found = apply_rules(binding, taken, keep)
            events += [(e, 1) for e in found]
            held += taken
            parts[-1] = parts[-1][0], max(parts[-1][1], *(us for _, us, _ in taken))
            i += len(taken)
        return binding, events, (before, held)

    def _insert(self, address: str, fresh: list[tuple], binding: tuple, parts: list[tuple[int, int]], newest: tuple, keep: int | None):
        """Put late sightings in their places: the binding at the end, what changes in the events, and the last part.  Changes ``parts``."""
        places: dict[int, list[tuple]] = {}
        starts = [start for start, _ in parts]
        for sighting in fresh:
            places.setdefault(max(bisect_right(starts, sighting[0]) - 1, 0), []).append(sighting)
        changes, result, moved, current, end = [], [], False, None, len(parts) - 1
        for i, part in enumerate(parts):
            if i not in places and not moved:
                result.append(part)
                continue
            if i == end:
                before, held = newest
            else:
                before, held = pickle.loads(zlib.decompress(self.parts.getValue((address, part[0]))[0]))
                self.parts.removeKey((address, part[0]))
            seen = {seq for seq, _, _ in held}
            merged = sorted(held + [f for f in places.get(i, ()) if f[0] not in seen])
            start = current if moved else before
            old_after, old = apply_rules(before, held, keep)
            after, new = apply_rules(start, merged, keep)
            was, now = set(old), set(new)
            changes += [(e, -1) for e in old if e not in now] + [(e, 1) for e in new if e not in was]
            pieces = list(split_parts(start, merged, keep))
            result += [name for name, _ in pieces]
            if i == end:
                binding, newest = after, pieces.pop()[1]
            for name, piece in pieces:
                self._save(address, name, piece)
            current, moved = after, after != old_after
        parts[:] = result
        return binding, changes, newest

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        if self.tip.exists():
            held, _ = self._read()
            days = self.tip.get()[1]
            for address, (binding, _, last, parts, _) in list(held.items()):
                if self._forget_at(binding[3], last, days) <= timerValues.getCurrentWatermarkInMs():
                    for start, _ in parts[:-1]:
                        self.parts.removeKey((address, start))
                    del held[address]
            self._write(held, None, days)
        return iter(())

    def close(self) -> None:
        pass


class PackedTracker(BindingTracker):
    """Takes the sightings as :func:`pack_sightings` packs them."""

    def sightings(self, df: pd.DataFrame) -> Iterator[tuple]:
        return map(pickle.loads, df.sightings)


def track(sightings: DataFrame, root: str, days: DataFrame | None = None, late_days: int = LATE_DAYS) -> DataFrame:
    """Changes in the events of a stream of sightings (ifname, seq, ts, iptype, ipaddr, hwaddr), in the form of ``OUTPUT``.

    ``days`` (ifname, days) turns retention on.  Bindings start from the history stored below ``root``, if any.
    """
    spark = sightings.sparkSession

    def with_days(df: DataFrame) -> DataFrame:
        df = df.join(days, "ifname", "left") if days is not None else df.withColumn("days", F.lit(None).cast("int"))
        return df.withColumn("days", F.coalesce("days", F.lit(DEFAULT_RETENTION_DAYS)).cast("int"))

    # As a number the time no longer carries the watermark, so that Spark drops no late rows.
    slot = F.pmod(F.hash("iptype", "ipaddr"), F.lit(SLOTS)).alias("slot")
    place = ["ifname", slot, F.concat_ws(" ", "iptype", "ipaddr").alias("address")]
    rows = sightings.withWatermark("ts", f"{late_days} days").select(*place, "seq", F.unix_micros("ts").alias("us"), "hwaddr")
    rows = with_days(rows.mapInArrow(pack_sightings, "ifname string, slot int, sightings binary"))
    held = None
    if path_exists(spark, f"{root}/stored"):
        best = spark.read.schema(STORED).parquet(f"{root}/stored").groupBy(*KEY).agg(F.max(F.struct("first_seen", "hwaddr", "utime")).alias("b"))
        held = with_days(best.select(*place, F.unix_micros("b.first_seen").alias("first"), "b.hwaddr", "b.utime")).groupBy("ifname", "slot")
    return rows.groupBy("ifname", "slot").transformWithStateInPandas(PackedTracker(days is not None), OUTPUT, "Append", "EventTime", held)


def seed_history(history: DataFrame, root: str) -> None:
    """Start from stored history rows (KEY, hwaddr, first_seen, utime); a restart keeps what is there.

    Of rows that began at the same time, the greater MAC is current, then the later update.
    """
    if not path_exists(history.sparkSession, f"{root}/stored/_SUCCESS"):
        history.select(*KEY, "hwaddr", "first_seen", "utime").distinct().write.mode("overwrite").parquet(f"{root}/stored")


def store_changes(root: str, on_batch: Callable[[DataFrame, int], None] | None = None) -> Callable[[DataFrame, int], None]:
    """A per-batch function that stores the output of :func:`track` and hands it on."""
    def each(changes: DataFrame, batch_id: int) -> None:
        path = f"{root}/events/batch={batch_id}"
        changes.write.mode("overwrite").parquet(path)
        if on_batch is not None:
            on_batch(_timed(changes.sparkSession.read.schema(OUTPUT).parquet(path)), batch_id)
    return each


def _timed(changes: DataFrame) -> DataFrame:
    return changes.withColumn("ts", F.timestamp_micros("us"))


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return _timed(spark.read.schema(f"{OUTPUT}, batch bigint").parquet(f"{root}/events"))


def latest_states(spark: SparkSession, root: str) -> DataFrame:
    """The binding of each address after its last batch: KEY, hwaddr, first_seen, seq (null for stored ones), utime and last.

    ``last`` is the address's newest packet time in microseconds.
    """
    value = F.struct("hwaddr", F.col("ts").alias("first_seen"), F.when(F.col("seq") >= 0, F.col("seq")).alias("seq"), "utime", "last")
    return _changes(spark, root).where("sign = 0").groupBy(*KEY).agg(F.max_by(value, "batch").alias("_s")).select(*KEY, "_s.*")


def valid_events(spark: SparkSession, root: str) -> DataFrame:
    """All events but those withdrawn since."""
    newest = _changes(spark, root).where("sign != 0").groupBy("ifname", "seq").agg(
        F.max_by(F.struct("ts", "iptype", "ipaddr", "kind", "hwaddr", "old_hwaddr", "utime", "sign"), F.struct("batch", "sign")).alias("_e"))
    return newest.where("_e.sign = 1").select("ifname", "seq", "_e.*").select(*EVENT_COLUMNS)


def history_store(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """The history after all batches so far: KEY, hwaddr, first_seen, seq (null for stored rows) and utime.

    Readers can call this while the stream runs.  Stored rows and events are
    merged as they are read: a ``new`` event ends all earlier rows of its address, and a
    refresh moves the last update of the row that was current then.  Rows out of retention at
    the interface's last sighting are left out; ``days`` is (ifname, days).
    """
    opens = F.col("kind") != "refreshed"
    rows = valid_events(spark, root).select(
        *KEY, F.col("seq").alias("at"), "kind", "utime",
        F.when(opens, F.struct(F.col("ts").alias("first_seen"), "seq", "hwaddr", "utime")).alias("row"))
    if path_exists(spark, f"{root}/stored"):
        before = F.lit(-1).cast("long")
        rows = rows.unionByName(spark.read.schema(STORED).parquet(f"{root}/stored").select(
            *KEY, before.alias("at"), F.lit("stored").alias("kind"), "utime",
            F.struct("first_seen", before.alias("seq"), "hwaddr", "utime").alias("row")))
    address = Window.partitionBy(*KEY)
    rows = rows.withColumn("since", F.max(F.when(F.col("kind") == "new", F.col("at"))).over(address)).where(
        F.col("since").isNull() | (F.col("at") >= F.col("since")))
    current = F.max("row").over(address.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = rows.withColumn("current", current).groupBy(*KEY, F.when(opens, F.col("row")).otherwise(F.col("current")).alias("r")).agg(
        F.max("utime").alias("utime"))
    last = _changes(spark, root).where("sign = 0").groupBy("ifname").agg(epoch_seconds(F.timestamp_micros(F.max("last"))).alias("last"))
    held = held.join(last.join(days, "ifname", "left"), "ifname", "left")
    kept = F.col("utime") > F.col("last") - F.coalesce("days", F.lit(DEFAULT_RETENTION_DAYS)) * SECONDS_PER_DAY
    return held.where(F.col("last").isNull() | kept).select(
        *KEY, "r.hwaddr", "r.first_seen", F.when(F.col("r.seq") >= 0, F.col("r.seq")).alias("seq"), "utime")
