"""Exact byte-level BPE encoding with a tokenizer file, reusing the ids of repeated words."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: The tokenizer's split pattern never lets a token run from a visible character into white
#: space, so a text may be cut before every white space that follows a visible character.
_UNITS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: White space before a space: there the space is no safe cut.
_OTHER_CUTS = re.compile(r"[^\S\x1c-\x1f] ")
#: Words of letters with ASCII punctuation behind them. Tokens never hold both, nor reach into
#: the next word, so the model's merges find them in running text without the split pattern.
_PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ]+[!-&(-/:-@\[-`{-~]*")
_MAX_CACHED = 200_000
#: New words encoded together as one text.
_RUN = 64
#: Byte-level vocabularies write a byte as the character of its number, or, where that isn't
#: printable, as the next free character from 256 on.
_SHOWN = {byte: chr(256 + k) for k, byte in enumerate([*range(33), *range(127, 161), 173])}


class Encoder:
    """Encodes texts to bytes of little-endian unsigned 32-bit ids, and back.

    The result equals encoding the whole text with the tokenizers library without added
    special tokens, truncation or padding. Ids of words seen before come from a cache of
    bounded size.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}  # by any other piece of text
        self.after_space: dict[str, bytes] = {}  # by word with its punctuation
        self._token_bytes: list[bytes] | None = None
        self._opens_word: np.ndarray | None = None

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of many texts; most are cut at their spaces, which is fastest."""
        cut = [[] if _OTHER_CUTS.search(text) else text.split(" ") for text in texts]
        firsts = self._encode_units([words.pop(0) if words else text for text, words in zip(texts, cut)])
        if len(self.after_space) > 3 * _MAX_CACHED:
            self.after_space.clear()
        self._learn(list(set().union(*cut).difference(self.after_space)))
        get = self.after_space.__getitem__
        return [first + b"".join(map(get, words)) for first, words in zip(firsts, cut)]

    def _learn(self, words: list[str]) -> None:
        """Ids of words that follow a space, encoded as running text, which is faster than one by one.

        Only the first token of each word begins with a space, so these tokens part the words.
        """
        if self._opens_word is None:
            self._opens_word = np.array([of.startswith(b" ") for of in self._bytes()])
        plain = set(filter(_PLAIN.fullmatch, words))
        ascii_words = set(filter(str.isascii, plain))
        tokenize = self.tokenizer.model.tokenize
        by_merges = lambda text: [token.id for token in tokenize(text)]
        for group, encode in (
                (ascii_words, lambda text: by_merges(text.replace(" ", _SHOWN[32]))),
                (plain - ascii_words, lambda text: by_merges(text.encode().decode("latin-1").translate(_SHOWN))),
                (set(words) - plain, lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids)):
            group = list(group)
            for start in range(0, len(group), _RUN):
                run = group[start:start + _RUN]
                ids = np.array(encode(" " + " ".join(run)), "<u4")
                bounds = (4 * np.flatnonzero(self._opens_word[ids])).tolist()
                if len(bounds) == len(run) and "" not in run:
                    found = map(ids.tobytes().__getitem__, map(slice, bounds, bounds[1:] + [None]))
                else:  # white space of other kinds
                    found = self._encode_units([" " + word for word in run])
                self.after_space.update(zip(run, found))

    def _encode_units(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > _MAX_CACHED:
            self.known.clear()
        units = [_UNITS.findall(text) for text in texts]
        missing = list(set().union(*units).difference(self.known))
        for start in range(0, len(missing), 4096):
            part = missing[start:start + 4096]
            for unit, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.known[unit] = array("I", found.ids).tobytes()
        get = self.known.__getitem__
        return [b"".join(map(get, of_text)) for of_text in units]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        """Text of the ids, special tokens included, malformed UTF-8 replaced."""
        return b"".join(map(self._bytes().__getitem__,
                            np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")

    def _bytes(self) -> list[bytes]:
        if self._token_bytes is None:
            self._token_bytes = _bytes_of_tokens(self.tokenizer)
        return self._token_bytes


def _bytes_of_tokens(tokenizer) -> list[bytes]:
    """Bytes of every token, from the characters that stand for them in the vocabulary."""
    byte_of = {_SHOWN.get(b, chr(b)): b for b in range(256)}
    names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(map(byte_of.__getitem__, name)) if all(c in byte_of for c in name)
            else name.encode() for name in names]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker process's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
