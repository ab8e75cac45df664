"""Token ids of whole texts from a ``tokenizers`` file, through a word cache.

Words repeat far more often than texts do. Where the tokenizer splits at white
space before its model runs, the ids of a text are the ids of its words one
after the other, so each word is encoded once per worker and then looked up.
"""

from __future__ import annotations

import json
import re
from array import array
from itertools import islice
from unicodedata import normalize

import regex
from tokenizers import Tokenizer, models

MAX_WORDS, MAX_PIECES = 700_000, 200_000  # cached per Python worker
#: Texts with these go through the library whole: str.split() also splits at
#: the separators, and str.lower() looks at the letters around a sigma.
WHOLE = "[\x1c-\x1f\u03a3\u0130]"


def make_room(cache: dict, most: int) -> None:
    """Forget the newer half of a full cache: frequent words come early."""
    if len(cache) >= most:
        for key in list(islice(reversed(cache), most // 2)):
            del cache[key]


def byte_letters() -> dict[int, int]:
    """The printable stand-in of each byte in byte-level models: itself where
    it prints, else the next free character from U+0100 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in prints]
    return {b: b for b in prints} | {b: 0x100 + i for i, b in enumerate(others)}


class PieceIds(dict):
    """piece of a word, lower case -> its token ids."""

    def __init__(self, model: models.Model):
        super().__init__()
        self.model, self.letters = model, byte_letters()

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        make_room(self, MAX_PIECES)
        self[piece] = ids = array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return ids


class WordIds(dict):
    """lower-case word -> its token ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if (steps != ["NFC", "Replace", "Lowercase"] or (split["type"], level["type"]) != ("Split", "ByteLevel")
                or level["add_prefix_space"] or level["use_regex"]):
            raise ValueError(f"{path} is not a lower-casing byte-level tokenizer that splits at white space")
        self.whole = re.compile("|".join([WHOLE, *(re.escape(t["content"]) for t in spec["added_tokens"])]))
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.pieces = PieceIds(self.tokenizer.model)

    def __missing__(self, word: str) -> bytes:
        make_room(self, MAX_WORDS)
        self[word] = ids = b"".join(map(self.pieces.__getitem__, self.split(word)))
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` without added special tokens, 4 bytes each."""
        if self.whole.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, normalize("NFC", text).lower().split()))
