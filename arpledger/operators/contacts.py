"""Who asks for whom: contacts between devices, what spreads along them, and address scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arpledger.config import MICROS_PER_SECOND

# Time buckets that cut the history of one busy address or device into separate pieces.
BUCKET_MICROS = 3600 * MICROS_PER_SECOND
SCAN_SECONDS, SCAN_TARGETS = 300, 10


def contacts(addressed: DataFrame) -> DataFrame:
    """Requests for an address that another device held at that moment.

    ``addressed`` has one row per frame (see ``decode.addressed_frames``).  The holder is the
    device that last sent from the address before the request, however long ago.  Frames are
    ordered within an hour; a summary of one row per address and hour carries the holder on, so a busy
    address is spread over many tasks.  Returns ``(ifname, asker, holder, target_ip, ts)``.
    """
    hour = F.floor(F.unix_micros("ts") / BUCKET_MICROS)
    nobody = F.lit(None).cast("string")
    # A frame's own sender holds its address when the frame asks, so senders sort first.
    sender = F.struct(F.col("src_ip").alias("ip"), F.lit(0).alias("turn"), F.col("src_mac").alias("sender"), nobody.alias("asker"))
    target = F.struct(F.col("target_ip").alias("ip"), F.lit(1).alias("turn"), nobody.alias("sender"), F.col("src_mac").alias("asker"))
    roles = addressed.select("ifname", "seq", "ts", hour.alias("hour"), F.explode(F.when(F.col("asks"), F.array(sender, target)).otherwise(
        F.array(sender))).alias("role")).select("ifname", "seq", "ts", "hour", "role.*").checkpoint()
    within = Window.partitionBy("ifname", "ip", "hour").orderBy("ts", "seq", "turn")
    asked = roles.withColumn("latest", F.last("sender", ignorenulls=True).over(within)).where("asker is not null")
    hours = roles.groupBy("ifname", "ip", "hour").agg(F.max(F.when(F.col("turn") == 0, F.struct("ts", "seq", "sender"))).alias("newest"))
    before = Window.partitionBy("ifname", "ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("ifname", "ip", "hour", F.last("newest.sender", ignorenulls=True).over(before).alias("carried"))
    return (asked.join(carried, ["ifname", "ip", "hour"]).withColumn("holder", F.coalesce("latest", "carried")).where("holder != asker")
            .select("ifname", "asker", "holder", F.col("ip").alias("target_ip"), "ts"))


def contact_map(met: DataFrame) -> DataFrame:
    """One row per interface, asker and holder, from :func:`contacts`."""
    per_address = met.groupBy("ifname", "asker", "holder", "target_ip").agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
    return per_address.groupBy("ifname", "asker", "holder").agg(
        F.sum("n").alias("requests"), F.count(F.lit(1)).alias("addresses"), F.min("first").alias("first_asked"), F.max("last").alias("last_asked"))


def incident_reach(met: DataFrame, suspects: DataFrame) -> DataFrame:
    """Devices that ``suspects`` (``hwaddr``, ``since``) may have reached, directly or through others, and when first.

    Each step follows the contacts of the devices whose earliest time has just fallen, so the
    number of steps is that of contacts in the longest chain that brings news.
    """
    met = met.select("asker", "holder", "ts").distinct().checkpoint()
    start = suspects.groupBy(F.col("hwaddr").alias("device")).agg(F.min("since").alias("at")).checkpoint()
    reached = news = start
    while not news.isEmpty():
        found = (met.join(news, (F.col("asker") == F.col("device")) & (F.col("ts") >= F.col("at")))
                 .groupBy(F.col("holder").alias("device")).agg(F.min("ts").alias("at")))
        known = reached.withColumnRenamed("at", "known")
        news = found.join(known, "device", "left").where("known is null or at < known").select("device", "at").checkpoint()
        reached = reached.unionByName(news).groupBy("device").agg(F.min("at").alias("at")).checkpoint()
    return reached.join(start, "device", "left_anti").select(F.col("device").alias("hwaddr"), F.col("at").alias("reached_at"))


def address_scans(requests: DataFrame, seconds: int = SCAN_SECONDS, targets: int = SCAN_TARGETS) -> DataFrame:
    """Devices that ask for at least ``targets`` different addresses within ``seconds``.

    ``requests`` has ``ifname``, ``src_mac``, ``target_ip`` and ``ts``.  A request lets every span that
    begins up to ``seconds`` before it count its target.  For each target these beginnings are cut into
    disjoint intervals, and a running count of open intervals gives what a span beginning
    there holds.  Intervals are also cut at full hours, so each hour of a device is counted apart.
    """
    width, device = seconds * MICROS_PER_SECOND, ["ifname", "src_mac"]
    asked = requests.select(*device, "target_ip", F.unix_micros("ts").alias("t")).distinct()
    hours = F.sequence(F.floor((F.col("t") - width) / BUCKET_MICROS), F.floor(F.col("t") / BUCKET_MICROS))
    spread = asked.withColumn("hour", F.explode(hours))
    previous = F.lag("t").over(Window.partitionBy(*device, "target_ip", "hour").orderBy("t"))
    opened = F.greatest(previous + 1, F.col("t") - width, F.col("hour") * BUCKET_MICROS)
    closed = F.least(F.col("t") + 1, (F.col("hour") + 1) * BUCKET_MICROS)
    begins = F.floor(F.col("t") / BUCKET_MICROS) == F.col("hour")
    spans = spread.select(*device, "hour", "t", opened.alias("opened"), closed.alias("closed"), begins.alias("begins"))
    steps = F.array(F.struct(F.col("opened").alias("at"), F.when(F.col("opened") < F.col("closed"), 1).otherwise(0).alias("step"), F.lit(False).alias("begins")),
                    F.struct(F.col("closed").alias("at"), F.when(F.col("opened") < F.col("closed"), -1).otherwise(0).alias("step"), F.lit(False).alias("begins")),
                    F.struct(F.col("t").alias("at"), F.lit(0).alias("step"), F.col("begins").alias("begins")))
    events = spans.select(*device, "hour", F.explode(steps).alias("e")).groupBy(*device, "hour", "e.at").agg(
        F.sum("e.step").alias("step"), F.max("e.begins").alias("begins"))
    held = events.withColumn("held", F.sum("step").over(Window.partitionBy(*device, "hour").orderBy("at"))).where("begins")
    best = held.groupBy(*device).agg(F.max(F.struct("held", (-F.col("at")).alias("back"))).alias("best"))
    return best.where(F.col("best.held") >= targets).select(*device, F.col("best.held").alias("peak"), F.timestamp_micros(-F.col("best.back")).alias("peak_start"))
