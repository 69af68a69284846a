"""Text tokenization using a ``tokenizers`` vocabulary file.

Most words in a corpus repeat, so each worker caches their token ids. If a tokenizer never merges a
word with the following space or punctuation, texts are split at those boundaries, each distinct
segment is encoded once, and Arrow concatenates the ids. The result is identical to encoding the
whole text, at a fraction of the cost.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartlake.llm.batches import strings_to_buffers, strings_from_buffers

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED = 500_000
_MAX_CACHED_WORD_BYTES = 32
_ENCODE_BATCH_SIZE = 500
_WORD_END_CHARS = "!#$%&)*,.:;?"

# Splitting is enabled for a tokenizer only if it leaves this text's token ids unchanged.
_PROBE_TEXT = "It's  one of the 3.50 ,so\n - in the  \t'll é \u0301x\u00a0 y ΟΣ 世 界 1 2 ! ? \n\n z "
_PROBE_TEXT += "".join(f" etc{char} U{char}S{char}{char}'s" for char in _WORD_END_CHARS)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so executors do not need its file, and an end token id."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load the tokenizer file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        with open(path, encoding="utf-8") as file:
            return cls(spark.sparkContext.broadcast(file.read()), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered: dict[bytes, bytes] = {}
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.may_cut = (
            self.tokenizer.pre_tokenizer is not None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            and all(
                set(token.content).isdisjoint(f" {_WORD_END_CHARS}")
                for token in added_tokens
            )
            and np.array_equal(
                self._in_stretches(pa.array([_PROBE_TEXT]))[0],
                self._whole([_PROBE_TEXT])[0],
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._in_stretches(texts)
            if self.may_cut
            else self._whole(texts.to_pylist())
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.cumsum(
            [0, *map(len, ids)]
        )

    def _in_stretches(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = strings_to_buffers(texts)
        # A space next to a visible ASCII character starts or ends a run of whitespace.
        is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
        is_boundary = np.append(
            (data == 0x20) & (is_visible[:-2] | is_visible[2:]), True
        )
        is_boundary[1:-1] |= _is_in_charset(
            data[:-1], string.ascii_letters
        ) & _is_in_charset(data[1:], _WORD_END_CHARS)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(strings_from_buffers(data, segment_offsets))
        ids_by_segment = pa.array(self._recall(segments.dictionary), pa.large_binary())
        id_bytes, byte_offsets = strings_to_buffers(
            ids_by_segment.take(segments.indices)
        )
        first_segment_indices = np.searchsorted(segment_offsets, text_offsets)
        return (
            id_bytes.view(ID_TYPE),
            byte_offsets[first_segment_indices] // ID_TYPE.itemsize,
        )

    def _recall(self, distinct_segments: pa.Array) -> list[bytes]:
        """Return each segment's token ids as bytes, encoding only the cache misses."""
        segments = distinct_segments.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self.remembered.get, segments))
        cache_misses = {
            idx: segments[idx].decode()
            for idx, ids in enumerate(encoded)
            if ids is None
        }
        words = {
            idx: text
            for idx, text in cache_misses.items()
            if _is_space_prefixed_word(text)
        }
        non_words = {
            idx: text for idx, text in cache_misses.items() if idx not in words
        }
        for texts, encode in ((words, self._words_in_a_row), (non_words, self._whole)):
            index_iter = iter(texts)
            while batch_indices := list(islice(index_iter, _ENCODE_BATCH_SIZE)):
                ids, offsets = encode([texts[idx] for idx in batch_indices])
                id_bytes = ids.tobytes()
                spans = pairwise((offsets * ID_TYPE.itemsize).tolist())
                for idx, (start, end) in zip(batch_indices, spans):
                    encoded[idx] = id_bytes[start:end]
        for idx in islice(cache_misses, max(_MAX_REMEMBERED - len(self.remembered), 0)):
            if len(segments[idx]) <= _MAX_CACHED_WORD_BYTES:
                self.remembered[segments[idx]] = encoded[idx]
        return encoded

    def _words_in_a_row(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words in one call, falling back to ``_whole`` if word counts differ."""
        encoding = self.tokenizer.encode("".join(words), add_special_tokens=False)
        word_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        if len(word_starts) != len(words):
            return self._whole(words)
        return np.array(encoding.ids, ID_TYPE), np.append(word_starts, len(encoding))


def _is_space_prefixed_word(text: str) -> bool:
    return text[0] == " " and text[1:].isalpha()


def _is_in_charset(data: np.ndarray, charset: str) -> np.ndarray:
    lookup_table = bytes(chr(byte) in charset for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    """Return the worker process's encoder, cached across tasks.

    Tokenizer parallelism is disabled by default because Spark already uses all cores.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
