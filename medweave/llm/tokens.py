"""Tokenize documents and split the token ids into chunks that fit a training sequence.

Ids are stored in binary columns as little-endian unsigned integers, the same format that trainers read.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from medweave.llm.corpus import text_or_empty

SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BYTES_PER_CALL = 2**11
_SEQUENCES_PER_BATCH = 1_000
_SEQUENCE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the bytes of ``data`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the values and their offsets. Inverse of ``_to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0] if offsets[0] else offsets
    )


class BatchEncoder:
    """Encodes batches of texts, producing exactly the same ids as the wrapped tokenizer.

    Most words in a batch are duplicates. A byte-level tokenizer always starts a new token at a space followed by a
    non-whitespace character, so texts are split there and only the distinct words are tokenized.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        self._by_word = (
            is_byte_level
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._visible = ~np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES)
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._by_word &= not (added_token.lstrip or added_token.rstrip)
            (
                self._token_bytes[token_id],
                self._visible[added_token.content.encode()[0]],
            ) = (len(added_token.content.encode()), False)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        if not self._by_word:
            yield from map(self._plainly, texts.to_pylist())
            return
        data, text_offsets = _flatten_binary_array(texts)
        is_boundary = self._fresh_starts(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        ids_by_word = self._ids_of_words(words.dictionary)
        word_indices = words.indices
        for start, end in pairwise(np.searchsorted(word_offsets, text_offsets)):
            yield _flatten_binary_array(ids_by_word.take(word_indices[start:end]))[
                0
            ].view(TOKEN_ID_DTYPE)

    def _plainly(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _fresh_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask over byte offsets, including the end, of splits known not to change the tokenization."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._visible[data[1:]]
        return is_boundary

    def _ids_of_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        """Encode words in chunks to amortize call overhead, then split the ids per word using token byte lengths."""
        data, offsets = _flatten_binary_array(words)
        is_chunk_boundary = ~self._fresh_starts(data)[offsets] | (
            np.diff(offsets // _BYTES_PER_CALL, prepend=-1) > 0
        )
        chunk_ids = (
            self._plainly(data[start:end].tobytes().decode())
            for start, end in pairwise(offsets[is_chunk_boundary])
        )
        ids = np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *chunk_ids])
        return _to_binary_array(
            ids,
            np.searchsorted(self._token_bytes[ids].cumsum(), offsets, "right")
            * TOKEN_ID_DTYPE.itemsize,
        )


def tokenize_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    id_bytes: int = TOKEN_ID_DTYPE.itemsize,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return ``(doc_id, piece, start, length, ids_crc32, ids)``.

    Only documents longer than ``max_length`` are split. Their pieces have ``max_length`` ids, except that the first,
    piece 0, may be shorter. ``start`` is the piece's token offset in the document. Each id takes ``id_bytes`` bytes
    in ``ids``; the checksum always uses four bytes per id.

    A null or empty text yields only ``end_id``. Every row is treated as a separate document, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )

    def iter_pieces(encoder: BatchEncoder, batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = np.append(text_ids, TOKEN_ID_DTYPE.type(end_id))
            if not np.array_equal(output_ids := ids.astype(f"<u{id_bytes}"), ids):
                raise ValueError(
                    f"the ids of this vocabulary do not fit in {id_bytes} bytes"
                )
            stops = range(len(text_ids) % max_length + 1, len(ids) + 1, max_length)
            for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                yield doc_id, piece, start, stop - start, zlib.crc32(
                    ids[start:stop]
                ), output_ids[start:stop].tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = BatchEncoder(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            for rows in batched(iter_pieces(encoder, batch), _SEQUENCES_PER_BATCH):
                yield pa.record_batch(list(map(list, zip(*rows))), _SEQUENCE_SCHEMA)

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(tokenize_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
