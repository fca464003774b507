"""Token counting for whole texts that exactly matches the tokenizer's own library."""

import hashlib
import importlib.metadata
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from sparekeep.llm.arrays import lengths_to_offsets
from sparekeep.llm.texts import Texts

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}

_SPACES, _PUNCTUATION = b" \n", b",.!"
_MAX_CACHED_PIECES = 1 << 19

TokenCounter = Callable[[Texts], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file's content, which is shipped to executors, and the library that loads it."""

    library: str
    content: bytes

    @staticmethod
    def read(name: str, folder: str | None = None) -> "Vocabulary":
        """Load a `.json` or `.model` tokenizer file from `folder` (default: `$TOKENIZER_DIR`)."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(
                f"a tokenizer file ends in one of {list(_LIBRARY_BY_EXTENSION)}, got {name}"
            )
        return Vocabulary(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a digest of everything that affects counts: the file, the library and its version."""
        library_version = f"{self.library} {importlib.metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Return a single-threaded token counter that applies no BOS/EOS tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return _make_token_counter(
                lambda texts: processor.encode(texts, num_threads=1)
            )

        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        counter = _make_token_counter(
            lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )
        return (
            _make_cached_counter(counter)
            if _splits_at_word_ends(json.loads(self.content))
            else counter
        )


def _make_token_counter(encode: Callable[[list[str]], list]) -> TokenCounter:
    def count_tokens(texts: Texts) -> np.ndarray:
        counts = []
        for rows in texts.portions():
            strings = [
                text.decode(errors="replace")
                for text in texts[rows].to_arrow().to_pylist()
            ]
            counts += map(len, encode(strings))
        return np.array(counts, np.int64)

    return count_tokens


def _splits_at_word_ends(settings: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens never cross a word boundary."""
    pre_tokenizer = settings.get("pre_tokenizer") or {}
    return (
        not settings.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode()) & set(_SPACES + _PUNCTUATION)
            for token in settings.get("added_tokens", [])
        )
    )


def _make_cached_counter(counter: TokenCounter) -> TokenCounter:
    """Wrap `counter` to split texts at word boundaries and cache the count of each distinct piece."""
    cache: dict[bytes, int] = {}

    def count_tokens(texts: Texts) -> np.ndarray:
        boundaries = _find_word_boundaries(texts)
        pieces = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > _MAX_CACHED_PIECES:
            cache.clear()
        misses = [piece for piece in distinct_pieces if piece not in cache]
        cache.update(
            zip(misses, counter(Texts.of(pa.array(misses, pa.binary()))).tolist())
        )
        counts = np.array([cache[piece] for piece in distinct_pieces], np.int64)[
            pieces.indices.to_numpy()
        ]
        return np.diff(
            lengths_to_offsets(counts)[np.searchsorted(boundaries, texts.offsets)]
        )

    return count_tokens


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the text boundaries and offsets where the byte-level regex is guaranteed to end a token.

    A token always ends before whitespace that follows non-whitespace, and before punctuation that
    follows a letter. The two-byte characters from U+00C0 to U+07FF include no whitespace.
    """
    data = texts.data
    prev_byte = np.roll(data, 1)
    lead_byte = np.roll(data, 2)
    after_letter = ((prev_byte | 32) >= ord("a")) & ((prev_byte | 32) <= ord("z"))
    after_non_space = ((prev_byte > 32) & (prev_byte < 127)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiters, can_split in (
        (_SPACES, after_non_space),
        (_PUNCTUATION, after_letter),
    ):
        for delimiter in delimiters:
            is_boundary[:-1] |= can_split & (data == delimiter)
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
