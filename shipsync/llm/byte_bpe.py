"""Byte-level BPE vocabularies and the points at which a text can be cut without changing its tokens.

The split pattern of these vocabularies never lets one piece run across the
step from a visible character to a space or a line feed, and what it matches
from such a point on doesn't depend on what came before. Text between two such
points (a unit, mostly one word with the space before it) is therefore encoded
the same way alone as inside the whole text.
"""

from __future__ import annotations

import base64
import json
import re

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A visible character is followed by a space or line feed.
CUT = re.compile(r"(?<=\S)(?=[ \n])")
#: White space other than the space and the line feed.
RARE_SPACE = "\t\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0                　"
_LETTER, _MARK = "A-Za-zÀ-ÖØ-öø-ÿ", r"!-&(-/:-@\[-`{-~"
#: A letter, a digit or a mark is followed by one of another kind. The apostrophe can join what follows it, so it counts as none.
KIND_CUT = re.compile(f"(?<=[{_LETTER}])(?=[0-9{_MARK}])|(?<=[0-9])(?=[{_LETTER}{_MARK}])|(?<=[{_MARK}])(?=[0-9{_LETTER}])")


def units(text: str) -> list[str]:
    """The text in order, cut at every point where the tokens of both sides are independent."""
    marked = text.replace("\n", "\0\n").replace(" ", "\0 ")
    plain = "\0 \0" not in marked and "\0\n\0" not in marked and marked.count("\0") == text.count(" ") + text.count("\n")
    if not plain or text[:1] in (" ", "\n") or any(c in text for c in RARE_SPACE):
        return CUT.split(text)
    return marked.split("\0")


def rank_file_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a .tiktoken rank file, without special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _byte_symbols() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class JsonVocabulary:
    """Ids of whole texts as the tokenizers library gives them for a byte-level .json vocabulary, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["pre_tokenizer"] != {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} or spec["normalizer"]:
            raise ValueError(f"{path} isn't a plain byte-level BPE vocabulary")
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_symbols()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self._special}
        self._encoding = tiktoken.Encoding("json", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._cut_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")

    def ids(self, text: str) -> list[int]:
        if not any(s in text for s in self._special):
            return self._encoding.encode_ordinary(text)
        parts = self._cut_special.split(text)
        return [i for k, part in enumerate(parts) for i in ([self._special[part]] if k % 2 else self._encoding.encode_ordinary(part))]
