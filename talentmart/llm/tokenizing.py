"""Tokenise whole texts with a vocabulary in the format of the tokenizers library."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken
from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# How byte-level BPE parts a text before merging.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the other bytes follow from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


def byte_ranks(vocabulary: dict) -> dict[bytes, int] | None:
    """Ids by bytes if the vocabulary is plain byte-level BPE that merges in the order of its ids."""
    model, parts = vocabulary["model"], vocabulary.get("pre_tokenizer") or {}
    plain = (model["type"] == "BPE" and parts.get("type") == "ByteLevel" and parts.get("use_regex", True)
             and not parts.get("add_prefix_space") and not vocabulary.get("normalizer")
             and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                                "byte_fallback", "ignore_merges")))
    if not plain:
        return None
    letters, added = byte_letters(), {t["content"] for t in vocabulary["added_tokens"]}
    words = {w: i for w, i in model["vocab"].items() if w not in added}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(set(merged)) or len(words) != 256 + len(merged) or not all(set(w) <= letters.keys() for w in words):
        return None
    return {bytes(letters[c] for c in w): i for w, i in words.items()}


class TextTokenizer:
    """Token ids of a text as little-endian unsigned 32-bit integers, without special tokens.

    Plain byte-level BPE is encoded by tiktoken, which gives the same ids several times faster.
    Other vocabularies, and texts in which an added token is written out, are left to tokenizers.
    """

    def __init__(self, vocabulary_json: str):
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        vocabulary = json.loads(vocabulary_json)
        self._added = [t["content"] for t in vocabulary.get("added_tokens", [])]
        ranks = byte_ranks(vocabulary)
        self._fast = ranks and tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self._fast and not any(token in text for token in self._added):
            return self._fast.encode_to_numpy(text).astype("<u4").tobytes()
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
