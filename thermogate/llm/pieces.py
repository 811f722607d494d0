"""SentencePiece encoding and decoding.

Each task pre-tokenizes a block of texts into words, segments the distinct words that are not cached
from earlier blocks (see ``viterbi``) and maps the token ids back to the texts. No shuffle is
needed. The ``sentencepiece`` package is only used to read the model file.
"""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.llm.arrays import (
    lengths_to_offsets,
    split_bytes,
    to_list_array,
    concat_bytes,
)
from thermogate.llm.tasks import column, map_texts, record_batch, exclude_columns
from thermogate.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

# A block needs about fifteen times its size in memory.
_BLOCK_BYTES = 1 << 20
# Maximum size of the cache of words and token ids from earlier blocks.
_REMEMBERED_BYTES = 1 << 23
_SEGMENTED_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_ENCODED_SCHEMA = pa.schema({"ids": pa.list_(pa.int32()), "n_tokens": pa.int64()})


class Vocabulary:
    """A SentencePiece vocabulary, with the word boundary marker stored as a space.

    ``surfaces`` holds the bytes of every token id, ``scores`` the score of each id that can match text,
    and ``byte_ids`` the 256 byte fallback ids. ``merges`` indicates that the scores rank BPE merges.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        scores: dict[int, float],
        byte_ids: Sequence[int],
        merges: bool,
    ):
        ids = {surfaces[token_id].decode(): token_id for token_id in scores}
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError("pieces that span several words are not supported")
        self._segmenter = Segmenter(
            {piece: scores[token_id] for piece, token_id in ids.items()},
            ids,
            byte_ids,
            merges,
        )
        self._surfaces = pa.array(
            [*surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.binary()
        )
        mergeable_chars = set("".join(piece for piece in ids if len(piece) > 1))
        self._stands_alone = bytes(
            byte < 128 and chr(byte) not in mergeable_chars for byte in range(256)
        )
        self._forget()

    def _forget(self) -> None:
        self._remembered = record_batch(_SEGMENTED_SCHEMA, [[], []])

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span: before a run of markers and around unmergeable characters."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), WORD_BOUNDARY_MARKER, " "
        )
        data, text_offsets = concat_bytes(
            pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        )
        is_marker = np.frombuffer(data, np.uint8) == ord(" ")
        is_standalone = np.frombuffer(data.translate(self._stands_alone), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (is_marker[1:] > is_marker[:-1]) | is_standalone[1:] | is_standalone[:-1]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return split_bytes(data, word_offsets).view(pa.string()), np.searchsorted(
            word_offsets, text_offsets
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, segmenting only cache misses. ``words`` must be distinct."""
        known = self._remembered.filter(pc.is_in(self._remembered["word"], words))
        uncached = words.filter(pc.invert(pc.is_in(words, known["word"]))).sort()
        ids, offsets = self._segmenter.segment(uncached.to_numpy(zero_copy_only=False))
        segmented = record_batch(
            _SEGMENTED_SCHEMA,
            [uncached, to_list_array(np.asarray(ids), np.asarray(offsets))],
        )
        self._remembered = pa.concat_batches([self._remembered, segmented])
        if self._remembered.nbytes > _REMEMBERED_BYTES:
            self._forget()
        known = pa.concat_batches([known, segmented])
        return known["ids"].take(pc.index_in(words, known["word"]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, text_offsets = self._marked_words(texts)
        words = words.dictionary_encode()
        ids_per_word = self._word_ids(words.dictionary).take(words.indices)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        invalid_id = len(self._surfaces) - 1
        flat_ids = ids.flatten().fill_null(invalid_id).to_numpy()
        data, offsets = concat_bytes(
            self._surfaces.take(
                np.where((flat_ids < 0) | (flat_ids > invalid_id), invalid_id, flat_ids)
            )
        )
        texts = split_bytes(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        ).to_pylist()
        return pa.array(
            [text.removeprefix(b" ").decode(errors="replace") for text in texts],
            pa.string(),
        )


def _is_bpe_model(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support."""
    try:
        return not model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a BPE or unigram model, by default from the ``TOKENIZER_DIR`` directory.

    The model must be lossless: byte fallback, a leading word boundary marker and no other normalisation.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    probe = "A  \N{LATIN SMALL LIGATURE FI}\t "
    if not all(map(model.is_byte, byte_ids)) or model.normalize(
        probe
    ) != f" {probe}".replace(" ", WORD_BOUNDARY_MARKER):
        raise ValueError(f"{path} normalises text or has no byte fallback")
    surfaces, scores = [], {}
    for token_id in range(model.get_piece_size()):
        if model.is_byte(token_id):
            surfaces.append(bytes([byte_ids.index(token_id)]))
        elif (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_unused(token_id)
        ):
            surfaces.append(model.decode([token_id]).encode())
        else:
            surfaces.append(
                model.id_to_piece(token_id).replace(WORD_BOUNDARY_MARKER, " ").encode()
            )
            scores[token_id] = model.get_score(token_id)
    return Vocabulary(surfaces, scores, byte_ids, _is_bpe_model(model))


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    carry: Sequence[str] = ("doc_id",),
    *,
    verify: bool = False,
) -> DataFrame:
    """Return the ``carry`` columns, untruncated token ``ids`` and ``n_tokens`` for every row, including duplicates.

    Null and empty texts produce no ids, and control token names are encoded as ordinary text. With
    ``verify``, a ``round_trip`` column indicates whether the ids decode to the original text. This
    only fails if the text contains the word boundary marker, which SentencePiece treats as a space.
    """

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        checks = (
            [pc.equal(vocabulary.decode(ids), texts.fill_null(""))] if verify else []
        )
        return [ids, ids.value_lengths(), *checks]

    schema = (
        _ENCODED_SCHEMA.append(pa.field("round_trip", pa.bool_()))
        if verify
        else _ENCODED_SCHEMA
    )
    return map_texts(documents, encode, schema, carry, _BLOCK_BYTES)


def decode_ids(
    encoded: DataFrame, vocabulary: Vocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns and the ``text`` decoded from ``ids`` for every row.

    A null list decodes to an empty string. Null or unknown ids and invalid byte sequences decode to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded.select(
        *map(column, exclude_columns(carry, ["text"])), decode("ids").alias("text")
    )
