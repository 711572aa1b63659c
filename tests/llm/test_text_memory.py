"""What workers hold on to when they hash texts."""

import tracemalloc

import numpy as np
import pyarrow as pa

from scoreline.llm.text_arrays import prefix_hashes, slice_hashes, text_blocks


def test_a_long_text_leaves_no_memory_behind():
    prefix_hashes(np.zeros(10, np.uint8))
    tracemalloc.start()
    try:
        data = np.zeros(5_000_000, np.uint8)
        running = prefix_hashes(data)
        same = slice_hashes(running, np.array([0, 4_000_000]), np.array([100, 4_000_100]))
        assert same[0] == same[1]
        del data, running
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_columns_in_chunks_are_read_in_place():
    column = pa.chunked_array([["one", None, "three"], [], ["four", ""]], pa.large_string())
    blocks = list(text_blocks(column))
    assert [(block.first, bytes(block.data), block.offsets.tolist()) for block in blocks] == [
        (0, b"onethree", [0, 3, 3, 8]),
        (3, b"four", [0, 4, 4]),
    ]
