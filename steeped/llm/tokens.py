"""Subword ids of whole texts, one word at a time."""

from __future__ import annotations

import os
import re
import struct

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: Words whose ids one task keeps by default; when there are more, the cache starts anew.
CACHED_WORDS = 400_000
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Maps a word in UTF-8 to its ids as little-endian unsigned 32-bit integers.

    For byte-level tokenizers that ignore letter case and white space and split
    letters from punctuation: their ids of a text are those of its words in
    turn.  Plain words go straight to the merge model, which gives the same ids
    as the full tokenizer in a fraction of the time.
    """

    def __init__(self, path: str, most: int = CACHED_WORDS):
        super().__init__()
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        split = ByteLevel(add_prefix_space=False, use_regex=False)
        self.symbols = {ord(c): split.pre_tokenize_str(c)[0][0] for c in LETTERS}
        self.plain = re.compile(f"[{LETTERS}]+").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        core = text.rstrip(".,!")
        if core and len(core) < len(text) and core[-1].isalnum():
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        elif self.plain(lower := text.lower()):
            found = [token.id for token in self.model.tokenize(lower.translate(self.symbols))]
            ids = struct.pack(f"<{len(found)}I", *found)
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids

    def of_text(self, text: bytes | None) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split())) if text else b""

    def trim(self) -> None:
        """Forget all words if there are more than the cache may hold."""
        if len(self) > self.most:
            self.clear()
