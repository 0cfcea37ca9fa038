"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

# Text bytes or list elements per slice. Intermediate arrays are roughly 100 times this size.
DEFAULT_SLICE_SIZE = 2**20
# The odd number closest to 2**64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    output_ddl: str,
    drop: Sequence[str] = (),
    slice_size: int = DEFAULT_SLICE_SIZE,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` and remove those listed in ``drop``.

    ``compute`` takes one Arrow array per input and returns one array per output. It is called on
    slices in which the first input, a string or list column, totals about ``slice_size`` bytes
    or elements.
    """
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(*added_schema.names, *drop).schema
    schema = StructType([*passthrough_schema, *added_schema])
    n_inputs = len(inputs)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch.column(0), slice_size):
                columns = batch[row_slice].columns
                yield pa.record_batch(
                    [*columns[n_inputs:], *compute(*columns[:n_inputs])], schema.names
                )

    projection = [
        *inputs,
        *(f"`{name.replace('`', '``')}`" for name in passthrough_schema.names),
    ]
    projected_df = df.select(*projection).toDF(
        *(f"column_{index}" for index in range(len(projection)))
    )
    return projected_df.mapInArrow(process_batches, schema)


def iter_slices(values: pa.Array, size: int = DEFAULT_SLICE_SIZE) -> Iterator[slice]:
    """Return consecutive slices over a string or list array.

    Each slice exceeds ``size`` by at most the length of its last value.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Split a flat array into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings, replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [text.decode(errors="replace") for text in encoded]


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts as a flat array, along with the texts' offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in texts])


def hash_pairs(first: np.ndarray | int, second: np.ndarray | int) -> np.ndarray | int:
    """Compute the SplitMix64 hash of two numbers. Accepts integers or uint64 arrays."""
    mask = 2**64 - 1
    mixed = (first * HASH_MULTIPLIER + second) & mask
    mixed = ((mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9) & mask
    mixed = ((mixed ^ mixed >> 27) * 0x94D049BB133111EB) & mask
    return mixed ^ mixed >> 31
