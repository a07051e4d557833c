"""CRC-32 of any stretch of a byte string, from running CRCs of one scan.

CRC-32 is linear over GF(2): the sum of a string A followed by B is the sum of
A, shifted by the length of B, xor the sum of B. So two running sums give the
sum of what lies between them, whatever stands before it.

The string is scanned in lanes of equal length, all lanes one byte further at
a time. A stretch across lanes adds the sums of the lanes before.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

#: Bytes of one lane.
LANE = 1024
ONES = np.uint32(0xFFFFFFFF)


@lru_cache(maxsize=1)
def byte_table() -> np.ndarray:
    """What each value of the lowest byte turns into when it leaves the register."""
    return np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


@lru_cache(maxsize=32)
def shift_tables(power: int) -> np.ndarray:
    """Tables that shift a sum by ``2 ** power`` zero bytes: one for each of its four bytes."""
    single = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if power == 0:
        return single >> np.uint32(8) ^ byte_table()[single & np.uint32(255)]
    half = shift_tables(power - 1)
    return _through(half, _through(half, single))


def _through(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    out = tables[0][sums & np.uint32(255)]
    for k in range(1, 4):
        out ^= tables[k][sums >> np.uint32(8 * k) & np.uint32(255)]
    return out


def shifted(sums: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each sum shifted by its own number of zero bytes."""
    out = sums.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        own = np.flatnonzero(n_bytes >> power & 1)
        out[own] = _through(shift_tables(power), out[own])
    return out


class RunningSums:
    """The sums of all beginnings of a byte string, without initial or final inversion."""

    def __init__(self, data: np.ndarray) -> None:
        lanes = -(-len(data) // LANE)
        columns = np.concatenate([data, np.zeros(lanes * LANE - len(data), np.uint8)]).reshape(lanes, LANE).T
        table, register = byte_table(), np.zeros(lanes, np.uint32)
        self.within = np.zeros((LANE + 1, lanes + 1), np.uint32)
        for i, column in enumerate(np.ascontiguousarray(columns), start=1):
            register = register >> np.uint32(8) ^ table[(register ^ column) & np.uint32(255)]
            self.within[i, :lanes] = register
        # The sum of all lanes before each one.
        power = LANE.bit_length() - 1
        before, sums = 0, [0]
        tables = shift_tables(power).tolist()
        for own in self.within[LANE, :lanes].tolist():
            before = own ^ tables[0][before & 255] ^ tables[1][before >> 8 & 255] ^ tables[2][before >> 16 & 255] ^ tables[3][before >> 24]
            sums.append(before)
        self.before = np.array(sums, np.uint32)

    def _sums(self, ends: np.ndarray, whole: np.ndarray) -> np.ndarray:
        """Sums up to each end, from the start of its lane or, where ``whole``, of the string."""
        lane, place = np.divmod(ends, LANE)
        out = self.within[place, lane]
        out[whole] ^= shifted(self.before[lane[whole]], place[whole])
        return out

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """CRC-32 of the bytes from each start up to its end, as ``zlib.crc32`` gives it."""
        apart = starts // LANE != ends // LANE  # what stands before a common lane cancels out
        return self._sums(ends, apart) ^ shifted(self._sums(starts, apart) ^ ONES, ends - starts) ^ ONES
