"""Batch-encode texts to token IDs using a ``tokenizers`` file."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 64
_MARKER = "^"
_PROBE_TEXT = " It's 12  o'clock,\n\tnot (quite) noon . \r\n"


class TextEncoder:
    """Encodes each distinct word once if the tokenizer drops whitespace, otherwise whole texts.

    Roughly ``remembered_words`` words are cached across batches.
    """

    def __init__(self, tokenizer_json: bytes, remembered_words: int = 600_000) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._encode([_PROBE_TEXT]) == [
            b"".join(self._encode(_PROBE_TEXT.split()))
        ]
        self._known: dict[str, bytes] = {}
        self._remembered_words = remembered_words

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs packed as little-endian unsigned 32-bit integers."""
        if not self._by_word:
            return self._encode(texts.to_pylist())
        if len(self._known) > self._remembered_words:
            self._known.clear()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn([word for word in distinct if word not in self._known])
        word_ids = pa.array(list(map(self._known.get, distinct)), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids), b""
        ).to_pylist()

    def _encode(self, texts: Iterable[str]) -> list[bytes]:
        # A single-item batch runs on the task's own thread; Spark provides the parallelism.
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return [np.array(encode([text])[0].ids, ID_TYPE).tobytes() for text in texts]

    def _learn(self, new_words: list[str]) -> None:
        """Encode and cache new words in delimiter-separated batches.

        Falls back to per-word encoding if a word in the batch contains the delimiter's token.
        """
        (delimiter,) = self._encode([_MARKER])
        for words in itertools.batched(new_words, _WORDS_PER_CALL):
            encoded = self._encode([f" {_MARKER} ".join(words)])[0].split(delimiter)
            if len(encoded) != len(words) or any(
                len(ids) % ID_TYPE.itemsize for ids in encoded
            ):
                encoded = self._encode(words)
            self._known.update(zip(words, encoded))
