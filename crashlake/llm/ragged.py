"""Small numpy helpers for columns of texts and ragged arrays inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is a piece of its own.
PIECE_BYTES = 12 << 20


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, cut so that each piece holds a bounded amount of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Start of every segment and the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def gather(values: np.ndarray, offsets: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked segments of a ragged array one after another, and their offsets."""
    starts, lengths = offsets[picks], offsets[picks + 1] - offsets[picks]
    ends = offsets_of(lengths)
    return values[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends


def chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Texts cut at single spaces: the distinct chunks, each text's chunk numbers, and the texts' offsets.

    Every chunk but a text's first starts with its space. A text in which a
    space stands beside other white space stays one chunk, so joining a
    text's chunks gives the text, and no run of white space is cut.
    """
    whole = pc.match_substring_regex(texts, WIDE_SPACE)
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    offsets = split.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    flat = split.flatten().dictionary_encode()
    later = [" " + word for word in flat.dictionary.to_pylist()]
    codes = flat.indices.to_numpy().astype(np.int64)
    firsts = pc.if_else(whole, texts, pc.list_element(split, 0)).dictionary_encode()
    codes[offsets[:-1]] = firsts.indices.to_numpy() + len(later)
    return later + firsts.dictionary.to_pylist(), codes, offsets


WIDE_SPACE = r"[\s\p{Z}\x0B\x1C-\x1F\x{85}] | [\s\p{Z}\x0B\x1C-\x1F\x{85}]"


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """The rows of each value of the integer columns ``keys``; equal ones must follow one another."""
    held, last = [], None
    for batch in batches:
        if not len(batch):
            continue
        values = np.column_stack([batch.column(k).to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
            if held and (start or (values[0] != last).any()):
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
        last = values[-1]
    if held:
        yield pa.concat_batches(held)
