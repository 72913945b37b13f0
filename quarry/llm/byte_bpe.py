"""Byte-level BPE vocabularies of the GPT-2 family, read from either of their file formats."""

from __future__ import annotations

import base64
import json
import re

# How these vocabularies split a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of white space from this length on are encoded apart: looking ahead from
# within a run of a million characters overflows the splitter's stack.
LONG_RUN = re.compile(r"([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,})")


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in JSON vocabularies.

    Printable bytes stand for themselves, the others for letters from U+0100 up.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a vocabulary file: lines of base 64 and rank, or JSON."""
    if not data.lstrip().startswith(b"{"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
    vocabulary = json.loads(data)
    special = {token["content"] for token in vocabulary["added_tokens"]}
    model, letters = vocabulary["model"], _letters()
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    merged = [model["vocab"][left + right] for left, right in pairs]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary do not follow the order of its merges")
    return {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}


class ByteBpe:
    """Encodes texts of any kind and length; special tokens' strings are plain text."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) < 10000 or not LONG_RUN.search(text):
            return self.words.encode_ordinary(text)
        ids, carried = [], ""
        for i, part in enumerate(LONG_RUN.split(text)):
            if i % 2:  # the last blank of a run belongs to what follows
                ids += self.whole.encode_ordinary(part[:-1])
                carried = part[-1]
            else:
                ids += self.words.encode_ordinary(carried + part)
        return ids
