"""Replace the addresses in captured frames by consistent pseudonyms.

A secret key fixes every pseudonym, so all tasks and all later runs with that key agree without a
table of originals.  IP pseudonyms keep the structure of networks: two addresses of one family share exactly as
many leading bits as their pseudonyms do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame

from arpledger.operators import decode as dec

SHARED = "ifname string, seq bigint, ts timestamp, wire_len int, frame binary"
# Pseudonyms that a task remembers; a forgotten one is worked out again.
REMEMBERED = 1 << 18

MULTICAST_MAC = bytes.fromhex("3333")
SOLICITED_MAC = bytes.fromhex("3333ff")
SOLICITED_IP = bytes.fromhex("ff0200000000000000000001ff")
# Leading bits that stay as they are, by address length in bytes: all zeros, all ones (multicast for IPv6) and link-local.
FIXED_BITS = {4: ["0" * 32, "1" * 32, f"{0xA9FE:016b}"], 16: ["0" * 128, "1" * 8, f"{0xFE80 >> 6:010b}"]}


class Pseudonyms:
    """Pseudonyms of binary MAC and IP addresses under one secret key of 16 to 64 bytes."""

    def __init__(self, key: bytes):
        if not 16 <= len(key) <= 64:
            raise ValueError("the key must have 16 to 64 bytes")
        self.key = key
        self.mac = lru_cache(REMEMBERED)(self._mac)
        self.ip = lru_cache(REMEMBERED)(self._ip)

    def _noise(self, use: bytes, data: bytes, size: int = 32) -> int:
        return int.from_bytes(blake2b(data, key=self.key, person=use, digest_size=size).digest())

    def _ip(self, address: bytes) -> bytes:
        """Flip each bit or not, as the key and the bits before it decide."""
        size = 8 * len(address)
        if size == 128 and address[0] == 0xFF:
            return address
        bits = f"{int.from_bytes(address):0{size}b}"
        kept = 0
        for fixed in FIXED_BITS[len(address)]:
            same = next((i for i, bit in enumerate(fixed) if bits[i] != bit), len(fixed))
            # The first bit that differs stays too, else the address would take a fixed one's place.
            kept = max(kept, min(same + 1, len(fixed)))
        flips = 0
        for i, byte in enumerate(address):
            noise = self._noise(b"ip%d" % len(address), address[:i])
            for used in range(8):
                # One bit of noise for each way in which the byte can begin.
                flips = flips << 1 | noise >> (1 << used | byte >> 8 - used) & 1
        return (int.from_bytes(address) ^ flips & (1 << size - kept) - 1).to_bytes(len(address))

    def _mac(self, address: bytes) -> bytes:
        """Permute all MACs that agree in the two lowest bits of the first byte (multicast, locally administered)."""
        if self._is_fixed(address):
            return address
        low, value = address[0] & 3, (address[0] >> 2) << 40 | int.from_bytes(address[1:])
        while True:
            left, right = value >> 23, value & (1 << 23) - 1
            for turn in range(6):
                left, right = right, left ^ self._noise(b"mac", bytes([low, turn]) + right.to_bytes(3), 4) & (1 << 23) - 1
            value = left << 23 | right
            found = bytes([(value >> 40) << 2 | low]) + (value & (1 << 40) - 1).to_bytes(5)
            # Going on from a fixed address leads back to a free one, and no two to the same.
            if not self._is_fixed(found):
                return found

    @staticmethod
    def _is_fixed(mac: bytes) -> bool:
        return mac.startswith(MULTICAST_MAC) or mac in (bytes(6), b"\xff" * 6)

    def frame(self, frame: bytes) -> bytes:
        """An accepted ARP or Neighbor Discovery frame with pseudonyms; its length, types and options' sizes stay."""
        out = bytearray(frame)
        out[0:12] = self.mac(frame[0:6]) + self.mac(frame[6:12])
        if int.from_bytes(frame[12:14]) == dec.ETHERTYPE_ARP:
            out[22:] = self.mac(frame[22:28]) + self.ip(frame[28:32]) + self.mac(frame[32:38]) + self.ip(frame[38:42]) + bytes(len(frame) - 42)
            return bytes(out)
        target = self.ip(frame[62:78])
        out[22:54] = self.ip(frame[22:38]) + self.ip(frame[38:54])
        out[56:58] = bytes(2)  # the checksum could confirm a guessed address
        out[62:78] = target
        # These two are made from the end of the target's address.
        if frame.startswith(SOLICITED_IP, 38):
            out[51:54] = target[13:]
        if frame.startswith(SOLICITED_MAC):
            out[3:6] = target[13:]
        at = dec.ND_OPTIONS_START - 1
        while at + 2 <= len(frame):
            end = at + 8 * frame[at + 1]
            out[at + 2:end] = self.mac(frame[at + 2:end]) if frame[at] in (1, 2) else bytes(end - at - 2)
            at = end
        out[at:] = bytes(len(frame) - at)
        return bytes(out)


def share_frames(frames: DataFrame, key: bytes) -> DataFrame:
    """Accepted frames, one row per ``(ifname, seq)``, with a pseudonym in place of every address.

    ``frames`` are cut frames (see ``decode.cut_frames``).  Refused frames are left out, since
    their fields cannot be told apart for sure.
    """
    accepted = dec.without_repeats(dec.accepted_only(dec.decode(frames)))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key)
        for batch in batches:
            at = batch.schema.get_field_index("frame")
            yield batch.set_column(at, "frame", pa.array([names.frame(f) for f in batch.column(at).to_pylist()], pa.binary()))

    return accepted.select("ifname", "seq", "ts", "wire_len", "frame").mapInArrow(replace, SHARED)
