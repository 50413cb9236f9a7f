"""Words of many texts at once, as codes into the distinct words of a batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at a time, which bounds a task's memory; one longer text is handled alone.
SLICE_BYTES = 6 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts stay within ``size`` bytes; null texts become empty."""
    for batch in batches:
        place = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(place), "")
        batch = batch.set_column(place, column, texts)
        reached = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(reached):
            before = reached[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(reached, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, the code of every word in order, and where each text's words start.

    Words are runs without ASCII white space.  The starts have one entry more
    than there are texts.
    """
    lists = pc.ascii_split_whitespace(texts)
    found = lists.flatten().dictionary_encode()
    codes = found.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    words = found.dictionary
    empty = pc.index(words, pa.scalar("", words.type)).as_py()
    if empty >= 0:
        present = codes != empty
        offsets = np.concatenate([[0], np.cumsum(present)])[offsets]
        codes = codes[present]
    return words, codes, offsets


def sums_between(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each start to the next, 0 where nothing lies between."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
