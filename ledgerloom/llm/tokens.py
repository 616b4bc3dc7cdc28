"""Tokenising whole texts word by word, with the words seen before kept at hand.

Both encoders return the ids that the tokenizer's own library gives for the
whole text, as little-endian unsigned 32-bit integers. They cut a text only
where the tokenizer always cuts it too, encode each new word once, and join
the stored ids.
"""

from __future__ import annotations

import base64
import json
import os
from array import array

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# The split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space around a space: there a text isn't always cut in front of the space.
WIDE_SPACE = "[\\x09-\\x0D\\x1C-\\x20\\x85\\p{Z}] (?:[\\x09-\\x0D\\x1C-\\x20\\x85\\p{Z}]|$)"
MOST_WORDS = 400_000


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file, read once here and sent to the tasks; ``TOKENIZER_DIR`` names the default folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def rank_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: a base64 token and its id on each line."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _byte_of() -> dict[str, int]:
    """Byte-level vocabularies write a byte as itself if it prints, else as the next character from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelWords(dict):
    """Encodes with a byte-level BPE of the ``tokenizers`` library; the keys are words after a space."""

    def __init__(self, definition: bytes):
        super().__init__()
        of = _byte_of()
        vocabulary = json.loads(definition)["model"]["vocab"]
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {bytes(of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.core = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})._core_bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        if word.isalpha() and max(word) < "԰":
            ids = array("I", self.core.encode_single_piece(b" " + word.encode())).tobytes()
        else:
            ids = self.whole(" " + word)
        self[word] = ids
        return ids

    def whole(self, text: str) -> bytes:
        return bytes(self.core.encode_to_tiktoken_buffer(text, set()))

    def encode(self, texts: pa.Array) -> list[bytes]:
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_pylist()
        out = []
        for text, slow in zip(texts.to_pylist(), wide):
            if slow:
                out.append(self.whole(text))
            else:
                first, *rest = text.split(" ")
                out.append(self.whole(first) + b"".join([self[w] for w in rest]))
        return out


class WordEndWords(dict):
    """Encodes with a lower-casing BPE of the ``tokenizers`` library whose words end in ``</w>``.

    Plain words go through the same merges in a faster encoder, where byte
    255, which no text contains, stands for the word end. All others go
    through the library.
    """

    def __init__(self, definition: bytes):
        super().__init__()
        self.library = Tokenizer.from_str(definition.decode())
        self.library.encode_special_tokens = True
        of, ranks = _byte_of(), {}
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        for token, i in json.loads(definition)["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith("</w>")
                ranks[bytes(of[c] for c in (token[:-4] if ends else token)) + b"\xff" * ends] = i
        self.core = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.clear()
        if not word:
            ids = b""
        elif self._plain(word):
            ids = array("I", self.core.encode_single_piece(word.lower().encode() + b"\xff")).tobytes()
        elif len(word) > 1 and word[-1] in ".,|!" and self._plain(word[:-1]):
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = array("I", self.library.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    @staticmethod
    def _plain(word: str) -> bool:
        """Latin letters that stay single letters in lower case."""
        return word.isalpha() and max(word) < "ɐ" and "İ" not in word

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [b"".join([self[w] for w in text.replace("\n", " ").split(" ")]) for text in texts.to_pylist()]
