"""Byte-level BPE vocabularies, read from the files of public tokenizers.

Files are read on the driver and their content travels with the tasks, so
executors need no copy of them.
"""

from __future__ import annotations

import base64
import json

import tiktoken
from tokenizers import Tokenizer

# The split pattern that these vocabularies were built with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Letters, marks and digits up to here are classed alike by all Unicode
# versions; texts beyond go to the tokenizer's own library.
LAST_SETTLED = "ɏ"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file:
    printable bytes stand for themselves, the others follow from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class JsonBpe:
    """A byte-level BPE tokenizer from its ``.json`` content.

    ``ids`` gives what the tokenizers library gives for a text without added
    special tokens; a special token's string inside a text is that token.
    """

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = byte_letters()
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocabulary = {bytes(map(letters.__getitem__, token)): i
                           for token, i in spec["model"]["vocab"].items()
                           if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=PATTERN, special_tokens={},
                                      mergeable_ranks=self.vocabulary)

    def ids(self, text: str) -> list[int]:
        if not text:
            return []
        if max(text) > LAST_SETTLED or any(s in text for s in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)
