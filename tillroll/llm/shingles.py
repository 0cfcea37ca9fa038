"""Word shingle sets, each ordered by ascending document frequency.

Most shingles occur in only one document and can never be part of an intersection. They are found
by counting all shingles in the corpus, after which only their count is kept.

For counting, documents are hash-partitioned into blocks of a few megabytes, and shingles into
buckets. Each block sends its partial counts to each bucket as packed arrays, so a shingle is
shuffled once per block however many documents contain it. Each bucket returns the totals of its
shared shingles.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    HASH_MULTIPLIER,
    hash_pairs,
    to_list_array,
    lengths_to_offsets,
)

BLOCK_BYTES = 4 * 2**20
# Within a bucket, shingles are keyed by 32 bits of their hash. A collision overestimates their
# frequency, which makes pruning slightly less effective but does not change the results.
_KEY_BITS = 32
_COUNTS_SCHEMA = "block bigint, bucket bigint, keys binary, counts binary"
_SETS_SCHEMA = (
    "doc_id bigint, text_hash bigint, n_shingles bigint, digest string, shared array<bigint>,"
    " commonness double"
)


def build_ordered_shingle_sets(
    documents: DataFrame,
    width: int,
    min_shared: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Shingle each row's ``text`` and return its ``doc_id``, ``text_hash`` and ``n_shingles``.

    If at least the fraction ``min_shared`` of a set also occurs in other rows, the result includes
    a ``digest`` of the full set, the hashes of those ``shared`` shingles by ascending frequency,
    and ``commonness``, the mean frequency of the set's shingles. Otherwise the digest is null.
    """
    (total_bytes,) = documents.agg(F.sum(F.octet_length("text"))).first()
    block_count = (total_bytes or 0) // block_bytes + 1
    unused_bits = 64 - _KEY_BITS - (block_count // 2).bit_length()
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(block_count)).alias("block")
    blocks = documents.select(
        block, "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    blocks = blocks.repartition("block").groupBy("block")

    def count_shingles(texts: pa.Table) -> pa.Table:
        return _count_block_shingles(width, unused_bits, texts)

    def order_shingles(texts: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        return _order_block_shingles(
            width, unused_bits, min_shared, texts, bucket_totals
        )

    counts = blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals = counts.groupBy("bucket").applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        order_shingles, _SETS_SCHEMA
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit hashes of each text's distinct shingles, sorted by both.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words yields one shingle, and a text without words yields none.
    """
    row_indices, word_hashes = _word_hashes(texts)
    # Pad each text with zeros so that a window never extends into the next text.
    positions = np.arange(len(row_indices)) + row_indices * width
    padded = np.zeros(len(row_indices) + len(texts) * width, np.uint64)
    padded[positions] = word_hashes
    word_counts = np.bincount(row_indices, minlength=len(texts))
    last_starts = lengths_to_offsets(word_counts)[:-1] + np.maximum(
        word_counts - width, 0
    )
    is_window_start = np.arange(len(row_indices)) <= last_starts[row_indices]
    row_indices = row_indices[is_window_start]
    positions = positions[is_window_start]
    hashes = np.zeros(len(row_indices), np.uint64)
    for offset in range(width):
        hashes = (hashes + padded[offset:][positions]) * HASH_MULTIPLIER

    for start, end in pairwise(lengths_to_offsets(np.bincount(row_indices))):
        hashes[start:end].sort()
    is_first = np.ones(len(row_indices), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1])
    return row_indices[is_first], hashes[is_first]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word, reading its UTF-8 bytes eight at a time."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    joined = b" ".join([*encoded, b" " * 8]).lower()
    octets = np.frombuffer(joined, np.uint8)
    in_word = (octets != ord(" ")) & ((octets < ord("\t")) | (octets > ord("\r")))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )

    chunk_counts = (ends - starts + 7) >> 3
    chunk_offsets = lengths_to_offsets(chunk_counts)
    positions = np.repeat(
        starts - 8 * chunk_offsets[:-1], chunk_counts
    ) + 8 * np.arange(chunk_offsets[-1])
    remaining = (np.repeat(ends, chunk_counts) - positions).view(np.uint64)
    chunks = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)[positions]
    word_bytes = chunks << 8 * (8 - np.minimum(remaining, 8))
    hashes = np.add.reduceat(hash_pairs(remaining, word_bytes), chunk_offsets[:-1])
    return np.repeat(np.arange(len(texts)), np.diff(word_offsets)), hashes


def _count_block_shingles(width: int, unused_bits: int, block: pa.Table) -> pa.Table:
    _, hashes = shingle_hashes(block["text"].combine_chunks(), width)
    keys, counts = np.unique(hashes >> unused_bits, return_counts=True)
    buckets, lengths = np.unique(keys >> _KEY_BITS, return_counts=True)
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(buckets)),
            "bucket": buckets.astype(np.int64),
            "keys": _pack(keys, lengths),
            "counts": _pack(counts, lengths),
        }
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    row_indices, keys = _unpack(bucket["keys"])
    _, counts = _unpack(bucket["counts"])
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts).clip(max=2**32 - 1)[key_indices]
    is_shared = totals > 1
    lengths = np.bincount(row_indices[is_shared], minlength=len(bucket))
    result = bucket.select(["block", "bucket"])
    result = result.append_column("keys", _pack(keys[is_shared], lengths))
    return result.append_column("counts", _pack(totals[is_shared], lengths)).filter(
        lengths > 0
    )


def _order_block_shingles(
    width: int,
    unused_bits: int,
    min_shared: Fraction,
    block: pa.Table,
    totals: pa.Table,
) -> pa.Table:
    row_indices, hashes = shingle_hashes(block["text"].combine_chunks(), width)
    frequencies = _lookup_document_frequencies(
        hashes >> unused_bits, totals.sort_by("bucket")
    )
    sizes = np.bincount(row_indices, minlength=len(block))
    shared_counts = np.bincount(row_indices[frequencies > 1], minlength=len(block))
    is_candidate = (sizes > 0) & (
        shared_counts * min_shared.denominator >= sizes * min_shared.numerator
    )
    selected = np.flatnonzero(is_candidate[row_indices] & (frequencies > 1))
    selected = selected[np.lexsort((frequencies[selected], row_indices[selected]))]
    digests = (
        xxhash.xxh3_128_hexdigest(hashes[start:end].tobytes()) if needs_digest else None
        for needs_digest, (start, end) in zip(
            is_candidate, pairwise(lengths_to_offsets(sizes)), strict=True
        )
    )
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.string()),
            "shared": to_list_array(
                hashes[selected].view(np.int64), shared_counts * is_candidate
            ),
            "commonness": np.bincount(row_indices, frequencies, len(block))
            / np.maximum(sizes, 1),
        }
    )


def _lookup_document_frequencies(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Look up each key's document frequency in ``totals`` (sorted by bucket), defaulting to 1."""
    if not len(totals):
        return np.ones(len(keys), np.uint32)
    row_indices, low_bits = _unpack(totals["keys"])
    _, counts = _unpack(totals["counts"])
    shared_keys = (
        totals["bucket"].to_numpy().astype(np.uint64)[row_indices] << _KEY_BITS
        | low_bits
    )
    positions = np.searchsorted(shared_keys, keys).clip(max=len(shared_keys) - 1)
    return np.where(shared_keys[positions] == keys, counts[positions], 1)


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the low 32 bits of each value into one byte string per entry in ``lengths``."""
    buffers = (
        lengths_to_offsets(lengths * 4).astype(np.int32),
        values.astype(np.uint32),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, *map(pa.py_buffer, buffers)]
    )


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a column produced by ``_pack`` into row indices and values."""
    lengths = pc.binary_length(packed).to_numpy() // 4
    values = np.frombuffer(b"".join(packed.to_pylist()), np.uint32)
    return np.repeat(np.arange(len(packed), dtype=np.int32), lengths), values
