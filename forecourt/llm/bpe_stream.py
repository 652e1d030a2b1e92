"""Streaming byte-pair encoding and decoding in constant memory.

A merge list needs only bounded lookahead: future input can change the tokenization of a bounded
number of preceding bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
encoder derives that bound from the merge list and emits the tokens that can no longer change.
"""

import codecs
import json
import re
import sys
from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from forecourt.llm.arrays import from_binary
from forecourt.llm.tokenizing import get_pretokenizer_pattern

_NO_MERGE = sys.maxsize
# Maximum lookahead, in characters, that the pre-tokenizer patterns need to end a piece.
_PIECE_LOOKAHEAD = 2
# Trailing characters needed to correctly resume matching a run of letters, symbols or spaces.
_RUN_TAIL = 4
# Matches the last normalization boundary: NFC never composes or reorders across it.
_LAST_STARTER = regex.compile(r"(?rV1)[\p{NFC_QC=Y}&&\p{ccc=0}]")
# End of the Latin, Greek and Cyrillic blocks, where all regex engines classify letters alike.
_STABLE_UNICODE_LIMIT = "\u0530"


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def sufficient_lookahead(
    merges: Sequence[tuple[int, int, int]], widths: dict[int, int]
) -> int:
    """Return how many bytes of lookahead guarantee that a token is final.

    ``merges`` holds (left, right, merged) tuples in rank order. Tokens match those of any longer
    input up to a boundary, initially the end of the input read so far. A merge shifts the boundary
    back over its left token only if its right token immediately follows the boundary.
    ``max_shift`` tracks the largest possible shift for each token that can follow the boundary.
    """
    max_shift: dict[int, int] = {}
    for left, right, merged in merges:
        shift = max_shift.get(right, 0) + widths[left]
        max_shift[left] = max_shift[merged] = max(max_shift.get(left, 0), shift)
    return max(max_shift.values(), default=0)


class BpeRules:
    """Vocabulary and merge tables parsed from a byte-level BPE tokenizer file.

    The tokenizers library is used only for its Unicode tables; it is never given the merges.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        pattern = get_pretokenizer_pattern(spec)
        if not pattern:
            raise ValueError("only plain byte-level BPE tokenizers can be streamed")
        vocab, alphabet = model["vocab"], byte_alphabet()
        self.word_end = model.get("end_of_word_suffix") or ""
        self.has_decoder = spec["decoder"] is not None
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.spellings = {
            token_id: text for text, token_id in (vocab | self.special_ids).items()
        }
        special_patterns = sorted(
            map(re.escape, self.special_ids), key=len, reverse=True
        )
        self.special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        self._inner = [vocab[char] for char in alphabet]
        self._last = [vocab[char + self.word_end] for char in alphabet]
        self.widths = dict.fromkeys(self._inner + self._last, 1)
        merges = []
        for pair in model["merges"]:
            left_text, right_text = pair.split(" ") if isinstance(pair, str) else pair
            left, right, merged = (
                vocab[left_text],
                vocab[right_text],
                vocab[left_text + right_text],
            )
            if (
                merged in self.widths
                or left not in self.widths
                or right not in self.widths
            ):
                raise ValueError(
                    "every merge must make a new token out of earlier ones"
                )
            self.widths[merged] = self.widths[left] + self.widths[right]
            merges.append((left, right, merged))
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = [merged for _, _, merged in merges]
        self.lookahead = sufficient_lookahead(merges, self.widths)
        self.window = 2 * self.lookahead + max(self.widths.values())

        minimal_spec = spec | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        normalizer = Tokenizer.from_str(json.dumps(minimal_spec)).normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        self._find_pieces = regex.compile(pattern).findall
        self._split = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize normalized text into pieces. Merges never cross piece boundaries."""
        if text.isascii() or max(text) < _STABLE_UNICODE_LIMIT:
            return self._find_pieces(text)
        return [piece for piece, _ in self._split(text)]

    def merge(self, data: bytes, ends_piece: bool) -> list[int]:
        """Tokenize up to one window of bytes, applying merges in rank order, leftmost first."""
        tokens = list(map(self._inner.__getitem__, data))
        if ends_piece:
            tokens[-1] = self._last[data[-1]]
        tokens.append(-1)
        get_rank = self._ranks.get
        merged_ids = self._merged
        ranks = list(
            map(get_rank, zip(tokens, tokens[1:], strict=False), repeat(_NO_MERGE))
        )
        while (rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(rank)
            del tokens[pos], ranks[pos]
            tokens[pos] = token = merged_ids[rank]
            ranks[pos] = get_rank((token, tokens[pos + 1]), _NO_MERGE)
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], token), _NO_MERGE)
        return tokens[:-1]


class StreamEncoder:
    """An incremental BPE encoder whose output does not depend on how the input is chunked.

    Between calls it buffers at most one window of bytes and a few characters. The only exception
    is a contiguous run of combining marks, which must be fully buffered for Unicode normalization.
    """

    def __init__(self, rules: BpeRules) -> None:
        self._rules = rules
        self._longest_special = max(map(len, rules.special_ids), default=0)
        self._raw = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes."""
        return len(self._raw) + len(self._unsplit) + len(self._unmerged)

    def feed(self, text: str, final: bool = False) -> list[int]:
        """Encode a chunk and return the finalized ids. ``final`` flushes and resets the stream."""
        raw, ids, start = self._raw + text, [], 0
        # Text after ``end`` may be part of an incomplete special token.
        end = len(raw) if final else max(len(raw) - self._longest_special, 0)
        while (
            special := self._rules.special.search(raw, start)
        ) and special.start() < end:
            self._split(raw[start : special.start()], True, ids)
            ids.append(self._rules.special_ids[special[0]])
            start = special.end()
        if not final:
            starter = _LAST_STARTER.search(raw, start, max(start, end))
            end = starter.start() if starter else start
        self._split(raw[start:end], final, ids)
        self._raw = raw[end:]
        return ids

    def _split(self, raw: str, final: bool, ids: list[int]) -> None:
        text = self._unsplit + self._rules.normalize(raw)
        pieces = self._rules.pieces(text)
        pending_start = len(text)
        pending_piece = ""
        while pieces and not final:
            start = text.rfind(pieces[-1], 0, pending_start)
            if start + len(pieces[-1]) + _PIECE_LOOKAHEAD <= len(text):
                break
            pending_start, pending_piece = start, pieces.pop()
        for piece in pieces:
            self._merge(piece, True, ids)
        if prefix := pending_piece[:-_RUN_TAIL]:
            self._merge(prefix, False, ids)
        self._unsplit = text[pending_start + len(prefix) :]

    def _merge(self, text: str, ends_piece: bool, ids: list[int]) -> None:
        rules = self._rules
        data = self._unmerged + text.encode()
        start = 0
        while len(data) - start > rules.window:
            stable_end = start + rules.window - rules.lookahead
            for token in rules.merge(data[start : start + rules.window], False):
                if start + rules.widths[token] > stable_end:
                    break
                ids.append(token)
                start += rules.widths[token]
        if ends_piece:
            ids += rules.merge(data[start:], True)
        self._unmerged = b"" if ends_piece else data[start:]


class StreamDecoder:
    """An incremental BPE decoder that buffers at most three bytes between calls.

    Each id maps to a byte sequence, and an incremental UTF-8 decoder emits characters as they
    complete. Invalid sequences are replaced with U+FFFD, and unknown ids are skipped.

    With ``readable``, the decoder restores the original bytes and replaces each end-of-word suffix
    with a space. Otherwise it follows the tokenizer file: if no decoder is configured, the output
    is the raw vocabulary tokens joined by spaces.
    """

    def __init__(self, rules: BpeRules, readable: bool = False) -> None:
        restore_bytes = readable or rules.has_decoder
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}

        def token_to_bytes(token: str | None) -> bytes:
            if token is None:
                return b""
            if not restore_bytes or token in rules.special_ids:
                return (token if restore_bytes else " " + token).encode()
            chars = token.removesuffix(rules.word_end)
            return bytes(map(char_to_byte.get, chars)) + b" " * (chars != token)

        tokens = map(rules.spellings.get, range(max(rules.spellings) + 2))
        self._bytes = pa.array(map(token_to_bytes, tokens), pa.binary())
        self._joint = self._skip = 0 if restore_bytes else 1
        self._utf8 = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Sequence[int], final: bool = False) -> str:
        """Decode ids and return completed characters. ``final`` flushes and resets the stream."""
        clipped_ids = np.minimum(
            np.asarray(ids).astype(np.uint32, copy=False), len(self._bytes) - 1
        )
        data, _ = from_binary(self._bytes.take(clipped_ids), np.uint8)
        text = self._utf8.decode(data[self._skip :].tobytes(), final)
        if final or len(data):
            self._skip = self._joint if final else 0
        return text
