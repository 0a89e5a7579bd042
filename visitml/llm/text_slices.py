"""Cut Arrow batches of texts into parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about this many bytes, which bounds a task's memory.
GROUP_BYTES = 1 << 22


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch after about ``size`` bytes of text; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + size, "right"))
        last = max(last, first + 1)
        yield batch.slice(first, last - first)
        first = last
