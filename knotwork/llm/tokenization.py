"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from knotwork.functions.shipping import register_module_by_value
from knotwork.llm.batches import lengths_to_offsets, slice_batches_by_bytes
from knotwork.llm.columns import null_to_empty

register_module_by_value(__name__)

# A worker clears its word cache once it exceeds this many entries (about 100 MB).
REMEMBERED_WORDS = 3_000_000

_TRAILING_PUNCTUATION_PATTERN = "([A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?#$%&*]+)$"
_BYTES_AT_ONCE = 8 * 2**20
_WORDS_PER_CALL = 1000


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into chunks of `max_length` ids. The last may be shorter.

    Each output row has `doc_id`, the chunk index `piece`, the token offset `start`, `length`, `ids` and a checksum.
    `ids` are packed as unsigned little-endian integers: 16-bit if all of the tokenizer's ids fit, otherwise 32-bit.
    `ids_crc32` is always computed on the 32-bit encoding.

    Set `by_word` if the tokenizer drops whitespace and never merges across it or from a letter into punctuation.
    Each worker then caches the ids of each distinct word, which gives the same output several times faster.

    A null or empty text yields only `end_id`. Each row is a separate document, even with a null or duplicate
    `doc_id`. Other columns are ignored. The tokenizer file is read on the driver and broadcast to the executors.
    """
    if max_length < 1:
        raise ValueError(f"A piece must hold one token at least, not {max_length}")
    shared = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint"
    return texts.mapInArrow(
        partial(_tokenize_batches, shared, max_length, end_id, by_word), schema
    )


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids by word."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def by_text(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for text in texts:
            yield np.array(
                self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids,
                np.uint32,
            )

    def by_word(self, texts: pa.Array) -> list[np.ndarray]:
        ids = _encode_by_word(
            texts.cast(pa.string()), self._look_up_without_punctuation
        )
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _look_up_without_punctuation(self, words: pa.Array) -> pa.ListArray:
        """Encode trailing punctuation separately so that `word,` and `word.` reuse the cache entry for `word`."""
        return _encode_by_word(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"),
            self._look_up,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.ids = self.words[:0], self.ids[:0]
        # Arrow rehashes the second argument on every call, so pass the smaller array there.
        matches = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        new_ids = map(
            self._encode_words,
            batched(new_words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words]
        ), pa.concat_arrays([self.ids, *new_ids])
        return self.ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), pa.array(encoding.ids, pa.uint32())
        )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each text's words. `encode` receives each distinct word once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    ids = encode(words.dictionary).take(words.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(word_lists.offsets), ids.flatten())


def _tokenize_batches(
    shared: Broadcast,
    max_length: int,
    end_id: int,
    by_word: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
    encoder = shared.value["encoder"]
    storage_dtype = (
        "<u2" if max(encoder.tokenizer.get_vocab_size() - 1, end_id) < 2**16 else "<u4"
    )
    for batch in slice_batches_by_bytes(batches, "text", _BYTES_AT_ONCE):
        chunks = []
        for row_index, ids in enumerate(
            (encoder.by_word if by_word else encoder.by_text)(batch["text"])
        ):
            ids = np.append(ids, end_id).astype("<u4")
            for start in range(0, len(ids), max_length):
                chunk = ids[start : start + max_length]
                packed_ids = chunk.astype(storage_dtype).tobytes()
                chunks.append(
                    (
                        row_index,
                        start // max_length,
                        start,
                        len(chunk),
                        packed_ids,
                        zlib.crc32(chunk),
                    )
                )
        row_indices, chunk_indices, *columns = zip(*chunks)
        yield pa.record_batch(
            [
                batch["doc_id"].take(list(row_indices)),
                pa.array(chunk_indices, pa.int32()),
                *map(pa.array, columns),
            ],
            ["doc_id", "piece", "start", "length", "ids", "ids_crc32"],
        )
        # Arrow would otherwise retain its peak memory allocation for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
