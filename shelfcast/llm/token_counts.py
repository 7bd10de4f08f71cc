"""Count byte-pair encoding (BPE) tokens without materializing them.

Each pre-token starts as a doubly linked list with one symbol per byte. A min-heap yields the
lowest-ranked adjacent pair to merge, until no mergeable pair remains. The token count is the initial
number of symbols minus the number of merges.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.text import Kernel, as_list, map_texts, remembering, sanitize_text
from shelfcast.llm.vocabularies import broadcast_vocabulary

# Unicode's White_Space characters.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A pre-token never spans a word and its trailing whitespace, so it is safe to split texts there.
_SPACED_WORD_PATTERN = re.compile(
    rf"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
# With the plain byte-level pattern, pre-tokens also end before punctuation and after a single line break.
_BARE_WORD_PATTERN = re.compile(
    rf" ?+[^\W_]++(?=[\n -/:-?])|\n(?=\w)|{_SPACED_WORD_PATTERN.pattern}"
)
# Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_CODEPOINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}
_BYTE_SYMBOLS = [chr(_BYTE_TO_CODEPOINT.get(byte, byte)) for byte in range(256)]
# A byte's symbol ID is its value, plus _AT_WORD_END at the end of a word.
# _NO_SYMBOL is the sentinel for both ends of a pre-token.
_AT_WORD_END, _NO_SYMBOL = 256, 512


@dataclass(frozen=True)
class MergeTable:
    """BPE merges by symbol ID: ``left`` and ``right`` become ``merged[rank]``, where ``rank = ranks[left][right]``."""

    ranks: list[dict[int, int]]
    merged: list[int]

    @classmethod
    def of(
        cls, merges: Iterable[str | Sequence[str]], word_suffix: str = ""
    ) -> "MergeTable":
        """Build the table from a tokenizer's merges, with ranks starting at 1."""
        symbol_ids = {
            symbol + word_suffix: _AT_WORD_END + byte
            for byte, symbol in enumerate(_BYTE_SYMBOLS)
        }
        symbol_ids |= {symbol: byte for byte, symbol in enumerate(_BYTE_SYMBOLS)}
        ranks = [{} for _ in range(_NO_SYMBOL + 1)]
        merged = [_NO_SYMBOL]

        def get_or_assign_id(symbol: str) -> int:
            if symbol not in symbol_ids:
                symbol_ids[symbol] = len(ranks)
                ranks.append({})
            return symbol_ids[symbol]

        for merge in merges:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks[get_or_assign_id(left)][get_or_assign_id(right)] = len(merged)
            merged.append(get_or_assign_id(left + right))
        return cls(ranks, merged)


def count_after_merges(symbols: list[int], table: MergeTable) -> int:
    """Return the number of symbols left after applying all merges, lowest rank and leftmost first.

    Runs in O(n log n) for n symbols and mutates ``symbols`` in place.
    """
    size = len(symbols)
    ranks = table.ranks
    merged_by_rank = table.merged
    symbols.append(_NO_SYMBOL)
    # Heap entries are encoded as rank * size + position. An entry is stale once the rank at its position changes.
    pair_ranks = [ranks[symbols[pos]].get(symbols[pos + 1]) for pos in range(size)]
    heap = [rank * size + pos for pos, rank in enumerate(pair_ranks) if rank]
    heapify(heap)
    prev_links = list(range(-1, size))
    next_links = list(range(1, size + 1))
    n_merges = 0
    while heap:
        entry = heappop(heap)
        left = entry % size
        if pair_ranks[left] != entry // size:
            continue
        merged = symbols[left] = merged_by_rank[pair_ranks[left]]
        prev_pos = prev_links[left]
        right = next_links[left]
        next_pos = next_links[left] = next_links[right]
        prev_links[next_pos], pair_ranks[right] = left, None
        n_merges += 1
        rank = pair_ranks[prev_pos] = ranks[symbols[prev_pos]].get(merged)
        if rank:
            heappush(heap, rank * size + prev_pos)
        rank = pair_ranks[left] = ranks[merged].get(symbols[next_pos])
        if rank:
            heappush(heap, rank * size + left)
    return size - n_merges


def _validate_tokenizer(config: dict) -> None:
    """Raise ``ValueError`` if the tokenizer configuration would produce incorrect counts."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    is_byte_level = any(
        step.get("type") == "ByteLevel" and not step["add_prefix_space"]
        for step in steps
    )
    splits_words = any(
        step.get("use_regex") or step.get("behavior") == "Removed" for step in steps
    )
    unsupported = [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    if (
        model["type"] != "BPE"
        or not (is_byte_level and splits_words)
        or any(unsupported)
    ):
        raise ValueError(
            "Token counts need a plain byte-level BPE tokenizer whose pieces end where words end."
        )


def make_token_counter(tokenizer_bytes: bytes) -> Callable[[str], int]:
    """Build a function that counts a text's tokens, caching per-word counts to avoid most repeated merging."""
    config = json.loads(tokenizer_bytes)
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    table = MergeTable.of(config["model"]["merges"], word_suffix)
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
    is_plain_byte_level = (
        not tokenizer.normalizer and config["pre_tokenizer"]["type"] == "ByteLevel"
    )
    find_words = (
        _BARE_WORD_PATTERN if is_plain_byte_level else _SPACED_WORD_PATTERN
    ).findall

    def count_bpe_tokens(pre_token: bytes) -> int:
        symbols = list(pre_token)
        if word_suffix:
            symbols[-1] += _AT_WORD_END
        return count_after_merges(symbols, table)

    @remembering
    def count_word_tokens(word: str) -> int:
        if is_plain_byte_level and word.removeprefix(" ").isalpha():
            return count_bpe_tokens(word.encode())
        return sum(
            count_bpe_tokens(pre_token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"))
            for pre_token, _ in split(normalize(word))
        )

    def count_text_tokens(text: str) -> int:
        parts = special_pattern.split(text)
        return (
            len(parts)
            - 1
            + sum(sum(map(count_word_tokens, find_words(part))) for part in parts)
        )

    return count_text_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, using a byte-level BPE ``tokenizer.json``.

    No tokens are added and no padding or truncation is applied. A special token in the text counts as one token.
    Both counts are 0 for null or empty text. Duplicate rows and null IDs are preserved, other columns are
    ignored, and empty input returns no rows. Does not shuffle.
    """
    tokenizer_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    _validate_tokenizer(json.loads(tokenizer_broadcast.value))

    def make_kernel() -> Kernel:
        token_counter = make_token_counter(tokenizer_broadcast.value)
        return lambda texts: pa.array(map(token_counter, as_list(texts)), pa.int64())

    n_bytes = F.octet_length(sanitize_text()).cast("bigint")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        map_texts(make_kernel, "bigint").alias("n_tokens"),
    )
