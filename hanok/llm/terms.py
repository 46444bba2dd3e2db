"""Words of many texts at once, as spans over the texts' joined UTF-8 bytes.

Word characters are given as a table of byte values.  Bytes of multi-byte
characters are all 0x80 or higher, so a table that treats these alike finds
the same words as a pattern over characters.  No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hanok.llm.texts import portions

#: Every byte value, with A-Z mapped to a-z.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_set(*spans: tuple[int, int]) -> np.ndarray:
    """A table telling which byte values lie in any of the inclusive ``spans``."""
    found = np.zeros(256, dtype=bool)
    for first, last in spans:
        found[first : last + 1] = True
    return found


#: Everything but the ASCII white space 0x20 and 0x09-0x0D.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))


class Terms(NamedTuple):
    """Words in the order of their texts: bytes ``starts:ends`` of ``data``, found in text number ``row``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


def find_terms(texts: Sequence[bytes], inside: np.ndarray) -> Terms:
    """All runs of ``inside`` bytes, with A-Z lower-cased; no run reaches over the end of a text."""
    data = LOWER[np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)]
    flags = np.zeros(len(data) + 1, dtype=bool)
    flags[1:] = inside[data]
    turns = np.flatnonzero(flags[1:] != flags[:-1])
    starts, ends = turns[::2], turns[1::2]
    stops = np.cumsum([len(t) + 1 for t in texts])
    return Terms(data, starts, ends, np.searchsorted(stops, starts, side="right"))


def text_portions(
    batches: Iterable[pa.RecordBatch], size: int = 4 << 20
) -> Iterator[tuple[pa.RecordBatch, Sequence[bytes]]]:
    """Consecutive rows with about ``size`` bytes in their column ``text``, and these texts; null gives ``b""``."""
    for rows in portions(batches, size):
        yield rows, [t or b"" for t in rows.column("text").cast(pa.large_binary()).to_pylist()]
