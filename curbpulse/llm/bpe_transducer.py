"""A streaming byte-level BPE transducer that processes chunked text in one pass and constant memory.

BPE is defined on whole words, and the last byte of a word can change its first token. However, such
a change propagates left only through merges of increasing rank, so the merge list bounds its reach
(Berglund and van der Merwe, 2023). Tokens further than this *lookahead* from the end of the input
read so far are stable and are emitted immediately.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import pyarrow as pa

from curbpulse.llm.bpe_words import WordSplitter

# Maximum number of characters the splitter inspects past the end of a word.
_WORD_LOOKAHEAD = 2
# Number of trailing characters the splitter needs to resume an incomplete word.
_OPEN_WORD_END = 3
# Bytes that map to their own code point in a vocabulary file. The rest are numbered from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_MERGE = 2**29
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


class BpeTransducer:
    """Encodes and decodes with one ``tokenizer.json`` file. Ids are passed as int32 bytes."""

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text("utf-8"))
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE}
        char_to_byte |= {
            chr(0x100 + index): byte for index, byte in enumerate(non_printable)
        }

        self.lookahead = compute_lookahead(merges)
        self._splitter = WordSplitter()
        self._byte_ids = [
            vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        # Merge ranks indexed by left and right token id, plus a byte-pair table for initial ranks.
        self._ranks = [{} for _ in range(max(vocab.values()) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._byte_ranks = [
            [self._ranks[left].get(right, _NO_MERGE) for right in self._byte_ids]
            for left in self._byte_ids
        ]
        self._merged_ids = [vocab[left + right] for left, right in merges]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._token_bytes = [b""] * (
            max([*vocab.values(), *self._special_ids.values()]) + 1
        )
        for token, token_id in (vocab | self._special_ids).items():
            raw_bytes = (
                token.encode()
                if token in self._special_ids
                else bytes(map(char_to_byte.get, token))
            )
            self._token_bytes[token_id] = raw_bytes

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed token ids as soon as later input can no longer change them."""
        # Text not yet split into words, and the unstable bytes carried over into its first word.
        text, pending = "", b""
        for segment, special_token in self._between_special_tokens(chunks):
            words = self._splitter.split(text + segment)
            text = ""
            while special_token is None and words and len(text) < _WORD_LOOKAHEAD:
                text = words.pop() + text
            if words and pending:
                yield self._whole_word(pending + words.pop(0).encode())
                pending = b""
            yield b"".join(map(self._known_words.__getitem__, words))
            if special_token:
                yield array("i", [self._special_ids[special_token]]).tobytes()
            elif len(text) > self.lookahead + _OPEN_WORD_END:
                stable_ids, pending = self._stable_start(
                    pending + text[:-_OPEN_WORD_END].encode()
                )
                text = text[-_OPEN_WORD_END:]
                yield stable_ids

    def decode(self, chunks: Iterable[pa.Array]) -> Iterator[str]:
        """Yield decoded text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD.

        A token may end mid-character. That character's bytes are the only state kept between chunks.
        """
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for chunk in chunks:
            ids = chunk.drop_null().to_numpy()
            tokens = self._token_table.take(
                ids[(ids >= 0) & (ids < len(self._token_bytes))]
            )
            yield decoder.decode(
                tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
            )
        yield decoder.decode(b"", final=True)

    def _between_special_tokens(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, str | None]]:
        """Split the input on special tokens, yielding (segment, delimiter) pairs.

        The delimiter is a special token, ``""`` at the end of input, or ``None`` if not yet known.
        """
        pattern, max_token_length = self._special_tokens
        text = ""
        for chunk in chunks:
            safe_end = len(text) - max_token_length
            consumed = 0
            for match in pattern.finditer(text):
                if match.start() <= safe_end:
                    yield text[consumed : match.start()], match[0]
                    consumed = match.end()
            if consumed < safe_end:
                yield text[consumed:safe_end], None
            text = text[max(consumed, safe_end) :] + chunk
        parts = [*pattern.split(text), ""]
        yield from zip(parts[::2], parts[1::2])

    def _whole_word(self, word: bytes) -> bytes:
        stable_ids, remainder = (
            self._stable_start(word) if len(word) > self.lookahead else (b"", word)
        )
        return stable_ids + array("i", self._merged(remainder)).tobytes()

    def _stable_start(self, data: bytes) -> tuple[bytes, bytes]:
        """Return the leading ids shared by all words starting with ``data``, and the remaining bytes."""
        stable_ids = array("i")
        pending = b""
        step = self.lookahead + 1
        for start in range(0, len(data), step):
            pending += data[start : start + step]
            for token in self._merged(pending):
                token_length = len(self._token_bytes[token])
                if len(pending) - token_length < self.lookahead:
                    break
                stable_ids.append(token)
                pending = pending[token_length:]
        return stable_ids.tobytes(), pending

    def _merged(self, data: bytes) -> list[int]:
        """Apply BPE merges to a short buffer, lowest rank first and leftmost first on ties."""
        merge_ranks = self._ranks
        byte_ids = self._byte_ids
        byte_ranks = self._byte_ranks
        tokens = [byte_ids[byte] for byte in data]
        ranks = [byte_ranks[left][right] for left, right in pairwise(data)]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            token = tokens[index] = self._merged_ids[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = merge_ranks[tokens[index - 1]].get(token, _NO_MERGE)
            if index < len(ranks):
                ranks[index] = merge_ranks[token].get(tokens[index + 1], _NO_MERGE)
        return tokens

    @cached_property
    def _special_tokens(self) -> tuple[re.Pattern, int]:
        tokens = sorted(self._special_ids, key=len, reverse=True)
        alternation = "|".join(map(re.escape, tokens)) or "(?!)"
        return re.compile(f"({alternation})"), max(map(len, tokens), default=0)

    @cached_property
    def _known_words(self) -> _WordCache:
        return _WordCache(self._whole_word)

    @cached_property
    def _token_table(self) -> pa.Array:
        return pa.array(self._token_bytes, pa.binary())


def compute_lookahead(merges: Iterable[list[str]]) -> int:
    """Return the maximum number of trailing bytes whose tokenization further input can change.

    A merge across the boundary of the affected suffix extends that suffix by its left token. The
    next such merge has a higher rank, and its right token is that left token or is built from it.
    """
    reach, merged_tokens = defaultdict(int), set()
    for left, right in merges:
        if left + right in merged_tokens or any(
            len(t) > 1 and t not in merged_tokens for t in (left, right)
        ):
            raise ValueError(
                "each token must be made by one merge, before any merge that uses it"
            )
        merged_tokens.add(left + right)
        reach[left] = reach[left + right] = max(reach[left], len(left) + reach[right])
    return max(reach.values(), default=0)


class _WordCache(dict):
    """A cache of token ids for recently seen short words, cleared when full."""

    def __init__(self, encode) -> None:
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word.encode())
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(model.get, options),
    ]
    unsupported += [
        t[o]
        for t in config["added_tokens"]
        for o in ("single_word", "lstrip", "rstrip")
    ]
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
