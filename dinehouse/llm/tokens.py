"""Fast, exact tokenising with public byte-level BPE vocabularies.

A byte-level BPE file of the ``tokenizers`` library whose merges stand in the
order of their ids can be encoded by ``tiktoken``, several times faster and
with the same ids.  `load_encoder` does that for the two usual layouts (words
with their leading space, and lower-case words with a word-end mark) and keeps
the original library for texts that hold a special token's string and for
every other file.
"""

from __future__ import annotations

import array
import json
import sys
import unicodedata
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

#: Split pattern of the byte-level pre-tokenizer, as the library defines it.
SPACED_WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_END = "</w>"


class LibraryEncoder:
    """Any tokenizer file, encoded by the ``tokenizers`` library itself."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)

    def ids(self, text: str) -> list[int]:
        return self.library.encode(text, add_special_tokens=False).ids


class RankEncoder(LibraryEncoder):
    """The ids of the library, found through the vocabulary's merge ranks."""

    def __init__(self, path: str, ranks: dict[bytes, int], pattern: str):
        super().__init__(path)
        self.fast = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> list[int]:
        if any(s in text for s in self.special):
            return super().ids(text)
        return self.fast.encode_ordinary(self.prepared(text))

    def prepared(self, text: str) -> str:
        return text


class WordEndEncoder(RankEncoder):
    """White space is dropped and each word's last symbol carries a mark.

    A line feed can't occur in a word, so it serves as the mark's byte.
    """

    def __init__(self, path: str, ranks: dict[bytes, int], words: str):
        super().__init__(path, ranks, r"[^\n]*\n")
        self.words = regex.compile(words)

    def prepared(self, text: str) -> str:
        found = self.words.findall(unicodedata.normalize("NFC", text).lower())
        return "\n".join(found) + "\n" if found else ""

    def ids(self, text: str) -> list[int]:
        # Python lower-cases these two by context or to other letters.
        if "Σ" in text or "İ" in text:
            return self.library.encode(text, add_special_tokens=False).ids
        return super().ids(text)


@lru_cache(maxsize=4)
def load_encoder(path: str) -> LibraryEncoder:
    """The encoder of one tokenizer file, loaded once per Python process."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, pre = spec["model"], spec.get("pre_tokenizer") or {}
    if model.get("type") != "BPE" or not _in_merge_order(model):
        return LibraryEncoder(path)
    added = {t["content"] for t in spec["added_tokens"]}
    byte_of = _byte_letters()
    if pre.get("type") == "ByteLevel" and not pre["add_prefix_space"] and not spec["normalizer"]:
        ranks = {_raw(t, byte_of): i for t, i in model["vocab"].items() if t not in added}
        return RankEncoder(path, ranks, SPACED_WORDS)
    steps = pre.get("pretokenizers", [])
    kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
    if (
        model.get("end_of_word_suffix") == WORD_END
        and [s["type"] for s in steps] == ["Split", "ByteLevel"]
        and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
        and kinds == ["NFC", "Replace", "Lowercase"]
    ):
        ranks = {}
        for token, i in model["vocab"].items():
            if token not in added:
                end = token.endswith(WORD_END)
                ranks[_raw(token.removesuffix(WORD_END), byte_of) + b"\n" * end] = i
        return WordEndEncoder(path, ranks, steps[0]["pattern"]["Regex"])
    return LibraryEncoder(path)


def little_endian(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit little-endian numbers."""
    numbers = array.array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def _in_merge_order(model: dict) -> bool:
    pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [model["vocab"].get(a + b, -1) for a, b in pairs]
    return all(x < y for x, y in zip(ids, ids[1:]))


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, inverted.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def _raw(token: str, byte_of: dict[str, int]) -> bytes:
    return bytes(byte_of[c] for c in token)
