"""Byte-level BPE vocabularies from a tokenizer's JSON file."""

from __future__ import annotations

import functools
import json

import regex
import tiktoken

# How byte-level tokenizers cut a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabularies: printable bytes are themselves,
    the others take the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Exact encoding and decoding: special tokens' strings in a text become their own ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.tokens = {i: token for token, i in ranks.items()}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        self.merger = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.split = regex.compile(SPLIT).findall
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def parts(self, text: str) -> list[str]:
        """The text cut at special tokens; these stand at the odd places."""
        if self._special and any(s in text for s in self.special):
            return self._special.split(text)
        return [text]

    def encode(self, text: str) -> list[int]:
        parts = self.parts(text)
        ids = self.merger.encode_ordinary(parts[0])
        for i, part in enumerate(parts[1:], 1):
            ids += [self.special[part]] if i % 2 else self.merger.encode_ordinary(part)
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(2)
def load(path: str) -> ByteBpe:
    """The vocabulary of a file, read once per Python process."""
    return ByteBpe(path)
