"""Token ids of whole texts as the tokenizers library gives them, with less work for each word."""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Bytes that a worker may spend on remembered pieces of text, and what one takes beside its own characters and ids.
REMEMBERED, ENTRY = 240 << 20, 190

#: A single space between two other characters: no tokenizer of words or bytes merges across it.
_GAP = re.compile(r"(?<=\S) (?=\S)")
_WIDE_GAP = re.compile(r"\s\s")

#: Letters that are one character however a text is normalised, and a word of them with what stands around it.
_LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
_WORD = re.compile(f"(\n?)([{_LETTERS}]+)([.,;:!?]*)")


#: How byte-level tokenizers split a text, written so that long words need no backtracking.
_BYTE_LEVEL_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class RankEncoder:
    """Encodes by ranks: the ids of a byte-level BPE tokenizer whose ids follow the order of its merges."""

    def __init__(self, definition: str, ranks: dict[bytes, int]):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.encoding = tiktoken.Encoding("ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers."""
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # white space in a run too long for the split pattern
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def merge_ranks(definition: str) -> dict[bytes, int] | None:
    """Ids by token bytes, if a tokenizer is plain byte-level BPE and its ids are its merge ranks."""
    tokenizer = json.loads(definition)
    model, split = tokenizer["model"], tokenizer["pre_tokenizer"] or {}
    merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model.get("merges", [])]
    ids = [model["vocab"].get(merge.replace(" ", "")) for merge in merges]
    plain = (split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
             and not tokenizer["normalizer"] and not model.get("end_of_word_suffix") and ids == list(range(256, 256 + len(ids))))
    if not plain:
        return None
    byte = _bytes_by_sign()
    return {bytes(map(byte.__getitem__, token)): rank for token, rank in model["vocab"].items() if rank < 256 + len(ids)}


def _bytes_by_sign() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary."""
    visible, hidden = set(ByteLevel.alphabet()), map(chr, range(256, 512))
    return {chr(value) if chr(value) in visible else next(hidden): value for value in range(256)}


class TextEncoder:
    """Encodes texts piece by piece; the ids are those of encoding each text whole, without special tokens.

    Plain words go straight to the tokenizer's model, as its preparation of a text costs several times
    more than the merging; everything else takes the whole way.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task for every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        prepare = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = str.maketrans({letter: prepare(letter)[0][0] for letter in _LETTERS})
        self.gap = prepare(" a")[0][0][:-1]  # what the space before a word becomes
        # Ids by piece; each piece has a space before it, or starts with a line break. When the recent ones take
        # half of the room, they become the older ones, and what was older and not met since is forgotten.
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.room = REMEMBERED // 2
        self.marks: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers."""
        first, *pieces = _GAP.split(text) if _WIDE_GAP.search(text) else text.replace("\n", " \n").split(" ")
        missing = set(pieces).difference(self.recent)
        if missing:
            again = [(piece, self.older[piece]) for piece in missing if piece in self.older]
            self._remember(again)
            self._learn(missing.difference(piece for piece, _ in again))
        ids = np.frombuffer(b"".join([*self._whole([first]), *map(self.recent.__getitem__, pieces)]), "<u4")
        if self.room < 0:
            self.recent, self.older, self.room = {}, self.recent, REMEMBERED // 2
            self.marks = {"": b""}
        return ids

    def _remember(self, pieces: list[tuple[str, bytes]]) -> None:
        self.recent.update(pieces)
        self.room -= sum([ENTRY + len(piece) + len(ids) for piece, ids in pieces])

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [_bytes(coded.ids) for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        plain = [word for word in map(_WORD.fullmatch, pieces) if word]
        if plain:
            words = " ".join([word[2] for word in plain])
            words = (self.normalizer.normalize_str(words) if self.normalizer else words).split(" ")
            learnt = {}
            for word, core in zip(plain, words, strict=True):
                before, after = word[1], word[3]
                for mark in (before, after):
                    if mark not in self.marks:
                        self.marks[mark], = self._whole([mark])
                alike = not before or not self.gap  # the word itself, as it stands after a space
                ids = learnt.get(core) or self.recent.get(core) or self.older.get(core) if alike else None
                if ids is None:
                    prepared = core.translate(self.letters)
                    ids = _bytes([token.id for token in self.model.tokenize(prepared if before else self.gap + prepared)])
                    if alike:
                        learnt[core] = ids
                learnt[word[0]] = self.marks[before] + ids + self.marks[after]
            self._remember(list(learnt.items()))
        other = list(pieces.difference([word[0] for word in plain]))
        self._remember(list(zip(other, self._whole([piece if piece[:1] == "\n" else " " + piece for piece in other]))))


def _bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


#: How tokenizers with word ends prepare a text: these steps, and nothing else.
_WORD_NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_WORD_SPLITTERS = [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
]

#: Kinds of characters. Two neighbours are of one word if their kinds share a bit and they aren't both numbers.
_LETTER, _SIGN, _SPACE, _NUMBER, _OTHERWISE, _UNSEEN = 1, 2, 7, 12, 16, 32


class WordEndEncoder:
    """Encodes by ranks where tokens know the ends of words: a space after each word stands for its end.

    Characters are looked up in tables, which the tokenizer itself fills as they are first met. Texts that
    need more than that to be normalised are left to `TextEncoder`.
    """

    def __init__(self, definition: str, ranks: dict[bytes, int]):
        self.pieces = TextEncoder(definition)
        self.tokenizer = self.pieces.tokenizer
        # With no special token at all, the library would look for an empty one at each character; no line break is left here.
        self.encoding = tiktoken.Encoding("word ends", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={"\n": len(ranks)})
        self.kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self.lower = np.zeros(0x110000, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers."""
        if not unicodedata.is_normalized("NFC", text):
            return self.pieces.encode(text)
        codes = np.frombuffer((text + "   ").encode("utf-32-le"), "<u4")
        kinds = self.kinds[codes]
        if kinds.max() == _UNSEEN:
            self._meet(np.unique(codes[kinds == _UNSEEN]).tolist())
            kinds = self.kinds[codes]
        if kinds.max() == _OTHERWISE:
            return self.pieces.encode(text)
        lower, shared = self.lower[codes], kinds[:-1] & kinds[1:]
        ends = (shared == 0) | (shared == _NUMBER)
        if "'" in text:
            _keep_contractions(lower, kinds, ends)
        words = np.insert(lower, np.flatnonzero(ends) + 1, 32)
        return self.encoding.encode_to_numpy(words.tobytes().decode("utf-32-le"), disallowed_special=())

    def _meet(self, codes: list[int]) -> None:
        for code in codes:
            lower = self.tokenizer.normalizer.normalize_str(chr(code))
            if len(lower) != 1 or unicodedata.category(chr(code)) == "Cn":  # unassigned: may combine with others
                self.kinds[code] = _OTHERWISE
                continue
            words = len(self.tokenizer.pre_tokenizer.pre_tokenize_str(f"a{lower}a {lower}{lower}"))
            self.kinds[code] = _SPACE if lower == " " else {2: _LETTER, 4: _SIGN, 5: _NUMBER}[words]
            self.lower[code] = ord(lower)


def _keep_contractions(lower: np.ndarray, kinds: np.ndarray, ends: np.ndarray) -> None:
    """Make 's, 't, 'm, 'd, 're, 've and 'll words of their own, unless other signs stand before the apostrophe."""
    marks = np.flatnonzero(lower[:-3] == ord("'"))
    marks = marks[kinds[marks - 1] != _SIGN]
    first, second = lower[marks + 1], lower[marks + 2]
    short = np.isin(first, [*map(ord, "stmd")])
    long = np.isin(first, [*map(ord, "rv")]) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    ends[marks[short | long]] = False
    ends[marks[short] + 1] = True
    ends[marks[long] + 2] = True


def word_end_ranks(definition: str) -> dict[bytes, int] | None:
    """Ids by token bytes, a space standing for the end of a word.

    None unless a tokenizer prepares texts as above and its ids are its merge ranks.
    """
    tokenizer = json.loads(definition)
    model, normalizer, splitter = tokenizer["model"], tokenizer["normalizer"] or {}, tokenizer["pre_tokenizer"] or {}
    plain = (model.get("end_of_word_suffix") == "</w>" and normalizer.get("normalizers") == _WORD_NORMALIZERS
             and splitter.get("pretokenizers") == _WORD_SPLITTERS
             and all(token["special"] for token in tokenizer["added_tokens"]))
    if not plain:
        return None
    merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model["merges"]]
    byte = _bytes_by_sign()
    first = [*byte, *(sign + "</w>" for sign in byte)]
    ids = [model["vocab"].get(merge.replace(" ", "")) for merge in merges]
    if ids != list(range(512, 512 + len(ids))) or {model["vocab"].get(token) for token in first} != set(range(512)):
        return None
    tokens = [(token.removesuffix("</w>"), token.endswith("</w>"), rank) for token, rank in model["vocab"].items() if rank < 512 + len(ids)]
    return {bytes(map(byte.__getitem__, signs)) + b" " * end: rank for signs, end, rank in tokens}


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder | RankEncoder | WordEndEncoder:
    """The fastest encoder that gives the tokenizer's ids."""
    if ranks := merge_ranks(definition):
        return RankEncoder(definition, ranks)
    ranks = word_end_ranks(definition)
    return WordEndEncoder(definition, ranks) if ranks else TextEncoder(definition)
