"""SentencePiece encoding with seeded BPE-dropout, and decoding.

Token ids come from the given model and, without dropout, match SentencePiece's output.
The one exception keeps decoding lossless: a literal U+2581 (SentencePiece's space marker) in the
input text is encoded with byte fallback.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.batches import to_list_array, to_python_strings, with_arrow_columns
from tillroll.llm.merge_dropout import NO_PIECE, MergeTable, segment

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class PieceCodec:
    """Encodes and decodes Arrow arrays with a SentencePiece model's vocabulary."""

    def __init__(
        self, table: MergeTable, surfaces: list[bytes], byte_ids: list[int], prefix: str
    ):
        self._table = table
        self._surfaces = pa.array([*surfaces, _REPLACEMENT_BYTES])
        self._byte_ids = np.array(byte_ids)
        self._prefix = prefix

    def encode(
        self, texts: pa.Array, row_seeds: np.ndarray, dropout: float
    ) -> pa.Array:
        """Encode each text as token ids; ``row_seeds`` determine which merges are dropped."""
        prefixed = [text and self._prefix + text for text in to_python_strings(texts)]
        pieces, code_points, row_indices = segment(
            self._table, prefixed, row_seeds, dropout
        )
        unknown = code_points[pieces == NO_PIECE]
        token_counts = np.ones(len(pieces), np.int64)
        token_counts[pieces == NO_PIECE] += np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, unknown, side="right"
        )
        ids = np.repeat(pieces.astype(np.int32), token_counts)
        fallback_bytes = unknown.tobytes().decode("utf-32-le").encode()
        ids[ids == NO_PIECE] = self._byte_ids[np.frombuffer(fallback_bytes, np.uint8)]
        id_lists = to_list_array(
            ids, np.bincount(row_indices, token_counts, len(texts))
        )
        return pa.ListArray.from_arrays(
            id_lists.offsets, id_lists.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            len(self._surfaces) - 1,
        )
        parts = to_list_array(
            self._surfaces.take(valid_ids), ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = [
            text.removeprefix(self._prefix)
            for text in to_python_strings(pc.binary_join(parts, b""))
        ]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))


def load_codec(model_path: str) -> PieceCodec:
    """Load a BPE model with byte fallback and no normalization; other models cannot be lossless.

    The file is read on the driver, which ships the vocabulary to the tasks.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = (
        "Two  spaces, a wide \N{FULLWIDTH LATIN CAPITAL LETTER A}, unsegmentedness\t "
    )
    prefix, is_unchanged, _ = (
        model.normalize(probe).replace(_SPACE_MARKER, " ").partition(probe)
    )
    if not is_unchanged or not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_path} normalises text or has no byte fallback")

    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in special_checks)
    )
    vocab = {
        model.id_to_piece(piece_id).replace(_SPACE_MARKER, " "): piece_id
        for piece_id in normal_ids
    }
    surfaces = {piece_id: text.encode() for text, piece_id in vocab.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    surfaces[model.unk_id()] = _REPLACEMENT_BYTES
    table = MergeTable(vocab, [model.get_score(piece_id) for piece_id in ids])
    codec = PieceCodec(
        table, [surfaces.get(piece_id, b"") for piece_id in ids], byte_ids, prefix
    )
    if codec.encode(pa.array([probe]), np.zeros(1, np.int64), 0)[
        0
    ].as_py() != model.encode(probe):
        raise ValueError(f"{model_path} does not segment by merges")
    return codec


def with_piece_ids(
    documents: DataFrame,
    codec: PieceCodec,
    text_col: str = "text",
    id_cols: Sequence[str] = ("doc_id",),
    dropout: float = 0.1,
    seed: int = 0,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each full text, adding ``ids``, ``n_tokens`` and a ``round_trips`` decoding check.

    Each merge is dropped with probability ``dropout``. The choice depends only on the seed, the
    ``id_cols`` and the text, so retries and duplicate rows get the same ids, while a different seed
    gives a different segmentation. Empty text has no ids; null text has null ids and 0 tokens. Only
    invalid UTF-8 fails to round-trip. The columns in ``drop`` are omitted from the output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    def encode_batch(texts: pa.Array, row_seeds: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts, row_seeds.to_numpy(), dropout)
        token_counts = ids.value_lengths().fill_null(0).cast(pa.int64())
        return [ids, token_counts, pc.equal(codec.decode(ids), texts).fill_null(True)]

    inputs = [F.col(text_col), F.xxhash64(F.lit(seed), *id_cols)]
    output_schema = "ids array<int>, n_tokens bigint, round_trips boolean"
    return with_arrow_columns(documents, encode_batch, inputs, output_schema, drop)


def with_decoded_text(
    encoded: DataFrame,
    codec: PieceCodec,
    ids_col: str = "ids",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the ``text`` decoded from ``ids_col``; a null list decodes to null.

    Control tokens produce no text. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    return with_arrow_columns(
        encoded,
        lambda id_lists: [codec.decode(id_lists)],
        [F.col(ids_col)],
        "text string",
        drop,
    )
