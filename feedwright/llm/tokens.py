"""Token ids of whole texts for a byte-level BPE vocabulary file of the ``tokenizers`` library.

The ids are those that the ``tokenizers`` library gives.  The merging itself is
done by ``tiktoken``, which needs a fraction of the time for the same result.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this kind cut a text into words.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes that the vocabulary spells as themselves; the others follow in order from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {
    chr(0x100 + i): b for i, b in enumerate(b for b in range(0x100) if b not in _PRINTABLE)}


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    words = stored["pre_tokenizer"]
    if words["type"] != "ByteLevel" or words["add_prefix_space"] or not words.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    # Ids follow the order of the merges, so they serve as ranks.
    ranks = {bytes(_BYTES[c] for c in piece): i for piece, i in stored["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, texts: list[str | None]) -> list[np.ndarray]:
    """The unsigned 32-bit ids of each text; a null text has none.

    The name of a special token inside a text becomes that token, as in the library.
    """
    encoding = _encoding(path)
    return [encoding.encode_to_numpy(text or "", allowed_special="all") for text in texts]
