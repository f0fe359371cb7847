"""Token ids of texts by a byte-level BPE tokenizer file.

The ids are those of the ``tokenizers`` library.  Files whose vocabulary is
numbered in merge order, as usual for this kind, are run by ``tiktoken``, which
gives the same ids in a quarter of the time; texts that hold a special token's
string, and all other files, go through ``tokenizers`` itself.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies of this kind.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    """The byte-level tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def character_bytes() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Encoder:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        vocabulary, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        letters = character_bytes()
        plain = spec.get("normalizer") is None and (spec.get("pre_tokenizer") or {}).get("type") == "ByteLevel" and not spec["pre_tokenizer"].get("add_prefix_space")
        self.fast = None
        if plain and merged == sorted(merged):
            ranks = {bytes(letters[c] for c in token): k for token, k in vocabulary.items() if token not in self.special}
            self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.fast.encode_ordinary(text), "<u4")


@functools.cache
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    return Encoder(path)
