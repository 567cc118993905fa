"""Canonical address text and address parsing.

Binary addresses become the text every join uses: lower-case colon MACs,
dotted quads and RFC 5952 IPv6 (lower case, the first longest run of two or
more zero groups compressed).  Formatting is built-in Spark expressions.

Parsing typed address text (lookups, DNS exports, scope rules) is built-in
expressions as well: it yields the address bytes as hex, and the canonical
text then comes from the same formatter the decoder uses, so parsed and
decoded addresses always compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpledger.functions.binary import hex_bytes

MAC_PATTERN = r"^[0-9A-Fa-f]{2}(:[0-9A-Fa-f]{2}){5}\z"
CANONICAL_MAC_PATTERN = r"^[0-9a-f]{2}(:[0-9a-f]{2}){5}\z"
# Longest text the history query accepts as an address.
MAX_ADDRESS_CHARS = 46


def ipv6_text_from_hex(h32: Column) -> Column:
    """RFC 5952 text of an IPv6 address given as 32 lower-case hex digits.

    Built from plain string functions only, so it stays in generated code.
    """
    groups = [F.lower(F.conv(F.substring(h32, 4 * i + 1, 4), 16, 16)) for i in range(8)]
    arr = F.array(*groups)
    flags = F.concat(*[F.when(F.substring(h32, 4 * i + 1, 4) == "0000", F.lit("0")).otherwise(F.lit("1"))
                       for i in range(8)])
    # Length of the longest run of zero groups (0 when there is no run of two or more).
    run = F.lit(0)
    for k in range(2, 9):
        run = F.when(F.instr(flags, "0" * k) > 0, F.lit(k)).otherwise(run)
    pos = F.instr(flags, F.repeat(F.lit("0"), run))
    left = F.array_join(F.slice(arr, F.lit(1), F.greatest(pos - 1, F.lit(0))), ":")
    right = F.array_join(F.slice(arr, pos + run, F.greatest(F.lit(9) - pos - run, F.lit(0))), ":")
    text = F.when(run >= 2, F.concat(left, F.lit("::"), right)).otherwise(F.concat_ws(":", *groups))
    return F.when(F.length(h32) == 32, text)


def ipv6_text(frame: Column, pos: int) -> Column:
    """Sixteen frame bytes at ``pos`` as RFC 5952 IPv6 text (one expression; for small inputs)."""
    return ipv6_text_from_hex(hex_bytes(frame, pos, 16))


def with_ipv6_text(df: DataFrame, h32: Column, out: str, dotted: bool = False) -> DataFrame:
    """Add column ``out``: the IPv6 text of ``h32`` (32 hex digits), computed in small steps.

    Each step is its own projection, so the expressions stay small enough for
    whole-stage code generation on the frame stream.  With ``dotted``, mapped
    (``::ffff:a.b.c.d``) and compatible (``::a.b.c.d``) addresses end in a
    dotted quad, as ``inet_ntop`` prints them.
    """
    h, t, r, p = F.col("_fmt_h"), F.col("_fmt_t"), F.col("_fmt_r"), F.col("_fmt_p")
    groups = [F.substring(h, 4 * i + 1, 4) for i in range(8)]
    df = df.withColumn("_fmt_h", h32)
    # All groups between colons, so that a run of zero groups is found as text.
    df = df.withColumn("_fmt_t", F.lower(F.concat(F.lit(":"), *[
        F.concat(F.when(g == "0000", F.lit("0")).otherwise(F.ltrim(g, F.lit("0"))), F.lit(":")) for g in groups])))
    run = F.lit(0)
    for k in range(2, 9):
        run = F.when(F.instr(t, ":0" * k + ":") > 0, F.lit(k)).otherwise(run)
    df = df.withColumn("_fmt_r", run)
    df = df.withColumn("_fmt_p", F.instr(t, F.concat(F.repeat(F.lit(":0"), r), F.lit(":"))))
    end = p + 2 * r + 1
    text = F.when(r >= 2, F.concat(F.substring(t, F.lit(2), p - 2), F.lit("::"), F.substring(t, end, F.length(t) - end))).otherwise(
        F.substring(t, F.lit(2), F.length(t) - 2))
    if dotted:
        head5_zero = F.substring(h, 1, 20) == F.lit("0" * 20)
        g6, g7 = F.substring(h, 21, 4), F.substring(h, 25, 4)
        tail = ipv4_text_from_hex(F.substring(h, 25, 8))
        text = (F.when(head5_zero & (g6 == "ffff"), F.concat(F.lit("::ffff:"), tail))
                .when(head5_zero & (g6 == "0000") & (g7 != "0000"), F.concat(F.lit("::"), tail))
                .otherwise(text))
    return df.withColumn(out, F.when(F.length(h) == 32, text)).drop("_fmt_h", "_fmt_t", "_fmt_r", "_fmt_p")


def ipv4_text_from_hex(h8: Column) -> Column:
    return F.concat_ws(".", *[F.conv(F.substring(h8, 2 * i + 1, 2), 16, 10) for i in range(4)])


def canonical_ip_from_hex(hexcol: Column) -> Column:
    """Canonical text of an address given as 8 (IPv4) or 32 (IPv6) hex digits."""
    return (
        F.when(F.length(hexcol) == 8, ipv4_text_from_hex(hexcol))
        .when(F.length(hexcol) == 32, ipv6_text_from_hex(hexcol))
    )


# A dotted quad of decimal octets 0-255 without leading zeros.
IPV4_PATTERN = r"^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}\z"
_GROUPS = r"^([0-9a-f]{1,4}(:[0-9a-f]{1,4})*)?\z"


def _ipv4_hex(t: Column) -> Column:
    octets = F.split(t, r"\.")
    return F.when(t.rlike(IPV4_PATTERN), F.concat(*[
        F.lpad(F.lower(F.hex(octets.getItem(i).cast("int"))), 2, "0") for i in range(4)]))


def with_ip_hex(df: DataFrame, text: Column, out: str) -> DataFrame:
    """Add ``out``: hex of the bytes of an IP address typed as text; null if it is not one.

    IPv4 must be a dotted quad without leading zeros; IPv6 may use any case,
    ``::`` compression and a dotted IPv4 tail.  Computed in small projection
    steps with built-in expressions, for typed inputs such as lookups, DNS
    exports and scope rules.
    """
    c = F.col
    df = df.withColumn("_ip_s", F.lower(text))
    df = df.withColumn("_ip_tail", F.regexp_extract(c("_ip_s"), r":([^:]*)$", 1))
    df = df.withColumn("_ip_th", _ipv4_hex(c("_ip_tail")))
    has_tail = c("_ip_s").contains(".")
    df = df.withColumn("_ip_body", F.when(has_tail, F.concat(
        F.substring(c("_ip_s"), F.lit(1), F.length(c("_ip_s")) - F.length(c("_ip_tail"))),
        F.substring(c("_ip_th"), 1, 4), F.lit(":"), F.substring(c("_ip_th"), 5, 4))).otherwise(c("_ip_s")))
    df = df.withColumn("_ip_parts", F.split(c("_ip_body"), "::", -1))
    two = F.size(c("_ip_parts")) == 2
    df = df.withColumn("_ip_l", c("_ip_parts").getItem(0)).withColumn(
        "_ip_r", F.when(two, c("_ip_parts").getItem(1)).otherwise(F.lit("")))
    empty = F.array().cast("array<string>")
    df = df.withColumn("_ip_lg", F.when(c("_ip_l") == "", empty).otherwise(F.split(c("_ip_l"), ":"))).withColumn(
        "_ip_rg", F.when(c("_ip_r") == "", empty).otherwise(F.split(c("_ip_r"), ":")))
    nl, nr = F.size(c("_ip_lg")), F.size(c("_ip_rg"))
    valid = (
        c("_ip_body").rlike(r"^[0-9a-f:]+\z") & (F.size(c("_ip_parts")) <= 2)
        & c("_ip_l").rlike(_GROUPS) & c("_ip_r").rlike(_GROUPS)
        & F.when(two, nl + nr <= 7).otherwise(nl == 8)
        & (~has_tail | c("_ip_th").isNotNull())
    )
    groups = F.when(two, F.concat(c("_ip_lg"), F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - nl - nr, F.lit(0))),
                                  c("_ip_rg"))).otherwise(c("_ip_lg"))
    v6 = F.when(F.coalesce(valid, F.lit(False)), F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ""))
    df = df.withColumn(out, F.when(c("_ip_s").contains(":"), v6).otherwise(_ipv4_hex(c("_ip_s"))))
    return df.drop("_ip_s", "_ip_tail", "_ip_th", "_ip_body", "_ip_parts", "_ip_l", "_ip_r", "_ip_lg", "_ip_rg")


def with_canonical_ip(df: DataFrame, hex_col: str, out: str) -> DataFrame:
    """Add ``out``: canonical text of the address in ``hex_col`` (8 or 32 hex digits)."""
    h = F.col(hex_col)
    df = with_ipv6_text(df, F.when(F.length(h) == 32, h), "_ip_v6")
    return df.withColumn(out, F.when(F.length(h) == 8, ipv4_text_from_hex(h)).otherwise(F.col("_ip_v6"))).drop("_ip_v6")


def with_parsed_ip(df: DataFrame, text: Column, hex_out: str, canon_out: str) -> DataFrame:
    """Add the address bytes (hex) and canonical text of IP text; both null when it is not an IP."""
    return with_canonical_ip(with_ip_hex(df, text, hex_out), hex_out, canon_out)


def _bits(h: Column, chunks: int) -> Column:
    return F.concat(*[F.lpad(F.conv(F.substring(h, 8 * i + 1, 8), 16, 2), 32, "0") for i in range(chunks)])


def _hex_of_bits(b: Column, chunks: int) -> Column:
    return F.concat(*[F.lpad(F.lower(F.conv(F.substring(b, 32 * i + 1, 32), 2, 16)), 8, "0") for i in range(chunks)])


def with_network_bounds(df: DataFrame, text: Column, lo_out: str, hi_out: str) -> DataFrame:
    """Add hex bounds of a CIDR network or single IP in ``text``; null when it is not an IP target."""
    c = F.col
    df = df.withColumn("_nb_t", F.trim(text))
    df = df.withColumn("_nb_addr", F.split(c("_nb_t"), "/").getItem(0)).withColumn(
        "_nb_len", F.get(F.split(c("_nb_t"), "/"), 1)).withColumn("_nb_n", F.size(F.split(c("_nb_t"), "/")))
    df = with_ip_hex(df, c("_nb_addr"), "_nb_h")
    nbits = F.length(c("_nb_h")) * 4
    df = df.withColumn("_nb_p", F.when(c("_nb_len").isNull(), nbits).otherwise(
        F.when(c("_nb_len").rlike(r"^[0-9]{1,3}\z"), c("_nb_len").cast("int"))))
    df = df.withColumn("_nb_ok", c("_nb_h").isNotNull() & c("_nb_p").isNotNull() & (c("_nb_p") <= nbits) & (c("_nb_n") <= 2))
    df = df.withColumn("_nb_chunks", F.length(c("_nb_h")) / 8)
    for name, fill in ((lo_out, "0"), (hi_out, "1")):
        out = None
        for chunks in (1, 4):
            bits = _bits(c("_nb_h"), chunks)
            head = F.substring(bits, F.lit(1), c("_nb_p"))
            val = _hex_of_bits(F.concat(head, F.repeat(F.lit(fill), F.lit(32 * chunks) - c("_nb_p"))), chunks)
            out = F.when(c("_nb_chunks") == chunks, val) if out is None else out.when(c("_nb_chunks") == chunks, val)
        df = df.withColumn(name, F.when(c("_nb_ok"), out))
    return df.drop("_nb_t", "_nb_addr", "_nb_len", "_nb_n", "_nb_h", "_nb_p", "_nb_ok", "_nb_chunks")


def is_mac_text(text: Column) -> Column:
    return (F.length(text) == 17) & text.rlike(MAC_PATTERN)


def ip_is_link_local(canonical: Column) -> Column:
    """True for canonical text in 169.254.0.0/16 or fe80::/10."""
    return canonical.startswith("169.254.") | canonical.rlike(r"^fe[89ab][0-9a-f]:")


def mac_is_private(mac: Column) -> Column:
    """Locally administered unicast MAC: second hex digit 2, 6, a or e."""
    return F.lower(F.substring(mac, 2, 1)).isin("2", "6", "a", "e")
