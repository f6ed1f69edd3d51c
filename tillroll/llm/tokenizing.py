"""Tokenize documents on Spark executors using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.batches import EncodedWords, lengths_to_offsets
from tillroll.sources.files import MissingInputError, join_path, read_text

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
CACHED_WORDS = 1_000_000
_TEXTS_PER_CALL = 2048
_WORDS_PER_TEXT = 256
# Delimits words that are encoded together as one string. This control character rarely occurs in real words.
_SEPARATOR = " \x01 "
_SPACING_PROBE = " One  two's,\tthree\n\n45 (six) "


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer with its end-of-document token id and a dtype wide enough for every token id."""

    definition: Broadcast
    end_id: int
    id_type: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> Encoder:
        """Load and broadcast a tokenizer from a local or Spark-readable path. Executors do not need the file.

        ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` env variable.
        """
        path = path or join_path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        definition = (
            Path(path).read_text("utf-8")
            if os.path.isfile(path)
            else read_text(spark, path)
        )
        if definition is None:
            raise MissingInputError(f"Missing input: there is no tokenizer at {path}.")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            np.dtype("<u2" if max_id < 2**16 else "<u4"),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids, with ``end_id`` appended to each text, and the offsets of the texts."""
        ids, offsets = _worker_tokenizer(self.definition.value, self.id_type).encode(
            texts.cast(pa.string())
        )
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """A tokenizer wrapper that caches token ids per word, producing the same ids as encoding the full text.

    Caching requires a tokenizer that uses an end-of-word suffix and discards whitespace between words. Other
    tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, id_type: np.dtype):
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._word_ids = pa.array([], pa.string()), self._encode_each([])
        text_ids, word_ids = (
            self._encode_each(texts).values
            for texts in ([_SPACING_PROBE], _SPACING_PROBE.split())
        )
        self._by_word = (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and text_ids == word_ids
        )
        self._separator_ids = self._encode_each([_SEPARATOR]).values.to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = EncodedWords.split(texts)
        encoded = self._look_up(words.vocabulary).take(words.codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[words.offsets]

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, caching new words while capacity allows.

        Entries are never evicted, since frequent words tend to appear early.
        """
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices[vocab_indices[hits]] = hits
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        uncached = new_words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            uncached[start : start + _WORDS_PER_TEXT]
            for start in range(0, len(uncached), _WORDS_PER_TEXT)
        )
        word_ids = pa.concat_arrays([self._word_ids, *map(self._encode_words, batches)])
        if len(word_ids) <= CACHED_WORDS:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words as one delimited string and split the ids by word, at half the cost of encoding each one."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [_SEPARATOR.join([*words, ""])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self._id_type)
        ends = (
            np.flatnonzero(ids == self._separator_ids)
            if len(self._separator_ids) == 1
            else ()
        )
        if len(ends) != len(words):
            return self._encode_each(words)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        ids, lengths = [np.empty(0, self._id_type)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), self._id_type))
            lengths += map(len, encoded)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
        )


# Spark reuses Python workers, so the word cache persists across tasks.
_worker_tokenizer = functools.lru_cache(maxsize=1)(_CachingTokenizer)
