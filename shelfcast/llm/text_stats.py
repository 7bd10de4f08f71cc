"""Character, line and repeated-word counts used by the quality rules and the classifier."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.text import HASH_MULTIPLIER, Words, as_bytes, rolling_hashes

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    keys = rolling_hashes(words.hashes(), REPEAT_WINDOW)[
        starts
    ] * HASH_MULTIPLIER + words.owner[starts].astype(np.uint64)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[
        starts[order[np.concatenate([duplicates, duplicates + 1])], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return np.bincount(words.owner[is_repeated], minlength=len(words.counts))


@dataclass(frozen=True)
class TextStats:
    """Per-text counts. ``byte_counts`` holds a 256-bin histogram per text. Line counts exclude blank lines."""

    words: Words
    byte_counts: np.ndarray
    word_chars: np.ndarray
    n_lines: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextStats":
        """Compute statistics for a chunk of texts."""
        words, encoded = Words.of(texts), as_bytes(texts)
        lines_by_text = [
            list(filter(bytes.strip, text.split(b"\n"))) for text in encoded
        ]
        return cls(
            words=words,
            byte_counts=np.array(
                [
                    np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                    for text in encoded
                ]
            ),
            word_chars=words.total(pc.utf8_length(words.vocabulary).to_numpy()).astype(
                np.int64
            ),
            n_lines=np.array([len(lines) for lines in lines_by_text]),
            n_dup_lines=np.array(
                [len(lines) - len(set(lines)) for lines in lines_by_text]
            ),
            n_repeat_words=_count_repeated_words(words),
        )

    def count(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the total occurrences of the given bytes in each text."""
        return self.byte_counts[:, list(byte_values)].sum(axis=1)
