"""NumPy word-array representation of texts, and a UDF that applies a kernel to texts in bounded chunks."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters.
WHITE_SPACE = b" \t\n\v\f\r"
CHUNK_BYTES = 1 << 20
# An odd multiplier with well-distributed bits, for combining hashes modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CACHE_BYTES, _ENTRY_BYTES = 72 << 20, 100
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# Maps a chunk of texts to one value per text.
Kernel = Callable[[pa.Array], pa.Array]
Result = TypeVar("Result")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def iter_chunk_slices(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``n_bytes`` each, to bound a kernel's memory usage."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // n_bytes
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(texts)]
    ):
        yield slice(start, stop)


def split_long_texts(texts: pa.Array, n_chars: int) -> tuple[pa.Array, np.ndarray]:
    """Return segments of up to about ``n_chars`` and their source text indices. Splits on whitespace if possible."""
    if (pc.max(pc.binary_length(texts)).as_py() or 0) <= n_chars:
        return texts, np.arange(len(texts))
    pattern = re.compile(
        rf".{{1,{n_chars}}}(?:\s|\Z)|.{{{n_chars}}}", re.DOTALL | re.ASCII
    )
    segments = pa.array(
        [pattern.findall(text) or [""] for text in as_list(texts)], pa.list_(texts.type)
    )
    return segments.flatten(), pc.list_parent_indices(segments).to_numpy()


def map_texts(make_kernel: Callable[[], Kernel], return_type: str) -> Column:
    """Apply a kernel to the ``text`` column. Each task calls ``make_kernel`` once, to load models or set up caches."""

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield kernel(texts[chunk])

    return apply_kernel(sanitize_text())


class _WordCache(dict):
    def __init__(self, compute: Callable[[str], object]) -> None:
        self.compute, self.used = compute, 0

    def __missing__(self, word: str) -> object:
        self.used += _ENTRY_BYTES + 4 * len(word)
        if self.used > _CACHE_BYTES:
            self.clear()
            self.used = 0
        result = self[word] = self.compute(word)
        return result


def remembering(compute: Callable[[str], Result]) -> Callable[[str], Result]:
    """Memoize a per-word function, clearing the cache when its estimated size exceeds ``_CACHE_BYTES``."""
    return _WordCache(compute).__getitem__


def to_struct_array(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Build a struct array for a kernel that returns multiple fields per text."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def as_list(texts: pa.Array) -> list:
    """Convert texts to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, where ``split`` and ``strip`` use only ``WHITE_SPACE`` and ``lower`` only A-Z."""
    return as_list(texts.cast(pa.large_binary()))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``length`` hashes."""
    n_windows = max(len(hashes) - length + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, length):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a chunk of texts, flattened in text order.

    Word ``i`` is ``vocabulary[ids[i]]`` and belongs to text ``owner[i]``. Text ``t`` has ``counts[t]``
    words. String operations run once per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        text_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_ids,
            np.bincount(text_ids, minlength=len(texts)),
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words. Each Chinese or Japanese character is a separate word."""
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
        )
        texts = pc.replace_substring_regex(
            texts, r"[\p{Han}\p{Hiragana}\p{Katakana}]", r" \0 "
        )
        return cls.of(
            pa.array(
                [text.translate(_PUNCTUATION_TO_SPACE) for text in as_bytes(texts)],
                pa.string(),
            )
        )

    @property
    def starts(self) -> np.ndarray:
        """The index of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def total(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum values over the words of each text, given one value per vocabulary entry."""
        return np.bincount(self.owner, entry_values[self.ids], len(self.counts))

    def entry_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across chunks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary)),
            np.uint64,
            len(self.vocabulary),
        )

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return self.entry_hashes()[self.ids]

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of each window of ``length`` words that lies within a single text."""
        end_text_ids = self.owner[length - 1 :]
        return np.flatnonzero(self.owner[: len(end_text_ids)] == end_text_ids)
