"""The vocabulary of a public BPE tokenizer, and the pieces its merges apply to.

Texts are cut at white space first. No rule of these tokenizers looks across
white space, so every chunk can be treated, and remembered, on its own.
Unicode normalisation and the split into pre-tokens are the tokenizer file's
own, run by its library; merging is left to the callers.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: A run of anything but Unicode white space.
CHUNK = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")

#: What Python also splits at, though it isn't white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def chunks(text: str) -> list[str]:
    """The chunks of a text: what stands between white space."""
    return CHUNK.findall(text) if any(mark in text for mark in _SEPARATORS) else text.split()


#: Chunks or pre-tokens that each Python worker remembers in either generation.
REMEMBERED = 1 << 18


class Recent(dict):
    """Values of a function for recent keys.

    Two generations bound the memory: when the younger is full, it becomes
    the older one, from which keys in use come back.
    """

    def __init__(self, function, size: int = REMEMBERED):
        self._function, self._size, self._older = function, size, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._function(key)
        if len(self) >= self._size:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Symbols, merges and special tokens of one BPE tokenizer file."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        if model["type"] != "BPE" or model["byte_fallback"] or model["ignore_merges"] or spec["decoder"]:
            raise ValueError("only plain BPE files without byte fallback or a decoder are supported")
        library = Tokenizer.from_str(source)
        self._normalize, self._split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._suffix = model["end_of_word_suffix"] or ""
        self._ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._plain = re.compile(pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9"))
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*self._ids.values(), *self.special.values()]))
        for token, number in [*self._ids.items(), *self.special.items()]:
            self.tokens[number] = token
        #: (left id, right id) to (rank, merged id).
        self.merges = {
            (self._ids[a], self._ids[b]): (rank, self._ids[a + b]) for rank, (a, b) in enumerate(model["merges"])
        }

    def pieces(self, chunk: str) -> list[str]:
        """Pre-tokens of a chunk, and special tokens as they stand.

        Printable ASCII only changes its case, and the file's pattern cuts it.
        """
        if "<" not in chunk or self._special is None:
            if chunk.isascii() and chunk.isprintable():
                return self._plain.findall(chunk.lower())
            return [piece for piece, _ in self._split(self._normalize(chunk))]
        out = []
        for part in self._special.split(chunk):
            if part in self.special:
                out.append(part)
            elif part:
                out += [piece for piece, _ in self._split(self._normalize(part))]
        return out

    def symbols(self, piece: str) -> list[int]:
        """The ids a pre-token starts from, one per letter; the last carries the word's end."""
        return [self._ids[letter] for letter in piece[:-1]] + [self._ids[piece[-1] + self._suffix]]


@lru_cache(maxsize=4)
def vocabulary(source: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's content, parsed once per process."""
    return Vocabulary(source)


def read_source(path: str) -> str:
    """The content of a tokenizer file, read where the job is started and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()
