"""SentencePiece encoding and decoding, with token ids that match the SentencePiece library.

Each task normalizes a batch of texts, splits them into space-prefixed words, and segments only the
distinct words missing from its cache, reusing work across common prefixes. No shuffle is required.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelflake.llm.arrays import to_list_array, to_struct_array, flatten_lists
from shelflake.llm.corpus import sanitize_text, with_struct_fields
from shelflake.llm.piece_model import SPACE_MARK, PieceModel
from shelflake.llm.words import WordEncoder, TokenizedTexts
from shelflake.llm.workers import kept_during_stage, map_column


def encode_pieces(
    documents: DataFrame, model_file: bytes, *, verify: bool = False
) -> DataFrame:
    """Tokenize each document's full `text` into `ids`, replacing any existing column of that name.

    With `verify`, the same task decodes the ids and records in `decodes_to_text` whether the text
    round-trips. A null or empty text produces no ids. Rows are encoded independently, including
    duplicates. Ties between unigram segmentations are broken in favour of the longer last piece.
    """
    _get_codec(model_file)

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = _get_codec(model_file).encode(texts)
        if not verify:
            return to_struct_array(ids=ids)
        decoded = _get_codec(model_file).decode(ids)
        return to_struct_array(
            ids=ids, decodes_to_text=pc.equal(decoded, texts.cast(pa.binary()))
        )

    fields = (
        "ids: array<int>, decodes_to_text: boolean" if verify else "ids: array<int>"
    )
    return with_struct_fields(
        documents,
        map_column(
            documents.sparkSession, sanitize_text(), encode_batch, f"struct<{fields}>"
        ),
    )


def decode_pieces(df: DataFrame, model_file: bytes) -> DataFrame:
    """Decode `ids` into a `decoded` text column, replacing any existing column of that name.

    This inverts `encode_pieces` up to the model's normalization, which treats "▁" as a space. Null
    `ids` decode to an empty string. Control, null and out-of-vocabulary ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    _get_codec(model_file)
    ids = F.col("ids").cast("array<int>")
    decoded = map_column(
        df.sparkSession,
        ids,
        lambda batch: _get_codec(model_file).decode(batch),
        "binary",
    )
    return df.withColumn("decoded", F.make_valid_utf8(decoded.cast("string")))


class _Codec:
    def __init__(self, model_file: bytes) -> None:
        model = PieceModel(model_file)
        self._adds_space = model.adds_space
        self._separators = model.separators
        self._normalize = SentencePieceProcessor(model_proto=model_file).normalize
        self._words = WordEncoder(model.encode_words, "<i4")
        self._surfaces = pa.array([*model.surfaces, b""], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = [
            self._normalize(text).replace(SPACE_MARK, " ") for text in texts.to_pylist()
        ]
        words = TokenizedTexts.spaced(
            pa.array(normalized, pa.string()), self._separators
        )
        ids, word_offsets = self._words.encode(words)
        return to_list_array(ids, word_offsets[words.offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        (ids, offsets), empty_surface_id = (
            flatten_lists(id_lists),
            len(self._surfaces) - 1,
        )
        ids = np.where(
            (ids >= 0) & (ids < empty_surface_id), ids, empty_surface_id
        ).astype(np.int32)
        decoded = pc.binary_join(to_list_array(self._surfaces.take(ids), offsets), b"")
        if not self._adds_space:
            return decoded
        stripped = pc.binary_replace_slice(decoded, 0, 1, b"")
        return pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)


@kept_during_stage
def _get_codec(model_file: bytes) -> _Codec:
    """Return the codec, cached on each worker across tasks. Raises if the model is unsupported."""
    return _Codec(model_file)
