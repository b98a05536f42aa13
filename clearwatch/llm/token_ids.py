"""Token ids of texts by a byte-pair vocabulary."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.json"
#: How texts are split before byte pairs are merged; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(tokenizer_dir: str) -> str:
    """The vocabulary file of a folder, as text to hand to the tasks."""
    with open(os.path.join(tokenizer_dir, VOCABULARY), encoding="utf-8") as file:
        return file.read()


class TextIds:
    """Encodes texts as the ``tokenizers`` library does with the same file, special tokens in the text included."""

    def __init__(self, vocabulary: str):
        stored = json.loads(vocabulary)
        # The file writes each byte as a character; those that are no visible one follow from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        byte = {chr(b if b in visible else next(hidden)): b for b in range(256)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def __call__(self, text: str | None) -> np.ndarray:
        """The ids of a whole text as 32-bit numbers; none for null."""
        return self.encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4", copy=False)
