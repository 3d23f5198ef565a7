"""Token ids of whole texts from a ``tokenizers`` vocabulary file.

Texts in Latin letters go through ``tiktoken``, which merges the same pairs in the same order
several times faster and keeps nothing between texts. Others go through the ``tokenizers``
library. Both kinds of vocabulary used here split a text at white space before anything else,
so there a word with the blank before it is encoded once and reused, up to a bounded number.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: White space of the vocabularies' split patterns (Unicode White_Space).
_SPACE = "\t-\r \x85\xa0  -     　"
#: A run of blanks but its last before a word, a word with one blank before it, or a blank.
_CHUNK = re.compile(f"[{_SPACE}]+(?![^{_SPACE}])| ?[^{_SPACE}]+|[{_SPACE}]")
#: ASCII signs but the apostrophe, which may begin a contraction.
_SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
_BLANK = re.compile(f"[{_SPACE}]")
#: Words whose ids a worker keeps; at about 250 bytes each.
CACHED_WORDS = 300_000
#: Characters of text whose new words are encoded in one go.
TEXT_AT_ONCE = 4_000_000


class WordCache:
    """Encodes texts through ``encode``, which maps new words to their ids as bytes.

    Ids are little-endian unsigned 32-bit integers, joined in one bytes object per text.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], size: int = CACHED_WORDS):
        self._encode, self._size, self._known = encode, size, {}

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text in order. New words of many texts are encoded together."""
        waiting, characters = [], 0
        for text in texts:
            waiting.append(_CHUNK.findall(text))
            characters += len(text)
            if characters >= TEXT_AT_ONCE:
                yield from self._encoded(waiting)
                waiting, characters = [], 0
        yield from self._encoded(waiting)

    def _encoded(self, texts: list[list[str]]) -> Iterator[bytes]:
        new = set().union(*texts).difference(self._known)
        if len(self._known) + len(new) > self._size:
            self._known.clear()
            new = set().union(*texts)
        ended = [(word, stem) for word in new if (stem := word.rstrip(_SIGNS)) != word and stem and "A" <= stem[-1] < "\u0250" and stem[-1].isalpha()]
        new.difference_update(word for word, _ in ended)
        for word, stem in ended:  # signs after a letter are a token of their own in both vocabularies
            new.update((stem, word[len(stem) :]))
        ordered = list(new.difference(self._known))
        self._known.update(zip(ordered, self._encode(ordered), strict=True))
        self._known.update((word, self._known[stem] + self._known[word[len(stem) :]]) for word, stem in ended)
        for words in texts:
            yield b"".join(map(self._known.__getitem__, words))


def _as_bytes(ids) -> bytes:
    return np.asarray(ids, dtype="<u4").tobytes()


def _between(tokenizer, separator: str) -> Callable[[list[str]], Iterable[bytes]]:
    """Encode many words in one call, with ``separator`` (one token of its own) between them."""
    mark = separator.strip(" ")
    (mark_id,) = tokenizer.encode(mark, add_special_tokens=False).ids

    def encode(words: list[str]) -> Iterable[bytes]:
        plain = [w for w in words if mark not in w and not _BLANK.search(w, 1 if len(w) > 1 else 0)]
        ids = np.asarray(tokenizer.encode(separator.join(plain), add_special_tokens=False).ids, dtype="<u4")
        ends = np.append(np.flatnonzero(ids == mark_id), len(ids)).tolist()
        found = {w: ids[a:b].tobytes() for w, a, b in zip(plain, [0, *(e + 1 for e in ends)], ends, strict=False)}
        if plain and len(ends) != len(plain):
            raise ValueError(f"{mark!r} is not a token of its own in this vocabulary")
        for w in words:
            yield found[w] if w in found else _as_bytes(tokenizer.encode(w, add_special_tokens=False).ids)

    return encode


_LATIN = [chr(c) for c in (*range(9, 14), *range(32, 127), *range(160, 256))]
_ALL_LATIN = re.compile(f"[{re.escape(''.join(_LATIN))}]*").fullmatch
#: Ends each word where a vocabulary tells word ends; texts in ``_LATIN`` don't hold it.
_END = "\x01"
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def _class(kind: str) -> str:
    return re.escape("".join(c for c in _LATIN if unicodedata.category(c)[0] == kind))


def _token_bytes(token: str, suffix: str | None) -> bytes:
    """A token's bytes. Files write printable bytes as their characters, the others as U+0100 and on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    ended = bool(suffix) and token.endswith(suffix)
    plain = token[: -len(suffix)] if ended else token
    return bytes(ord(c) if ord(c) < 256 else others[ord(c) - 256] for c in plain) + (_END.encode() if ended else b"")


class LatinEncoder:
    """Encodes texts in Latin letters by the merges of a byte-pair vocabulary file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        suffix = model["end_of_word_suffix"]
        ranks = {_token_bytes(token, suffix): number for token, number in model["vocab"].items()}
        letters, digits = _class("L"), _class("N")
        if suffix:
            self._words = re.compile(f"{_CONTRACTIONS}|[{letters}]+|[{digits}]|[^\\s{letters}{digits}]+")
            pattern = f"[^{_END}]+{_END}"
        else:
            self._words = None
            pattern = rf"{_CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+"
        self._encoding = tiktoken.Encoding("file", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self._words:
            text = "".join([word + _END for word in self._words.findall(text.lower())])
        return _as_bytes(self._encoding.encode_ordinary(text))


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers, one bytes object per text."""

    def __init__(self, path: str):
        self._latin, self._others = LatinEncoder(path), _library_words(path)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        texts = list(texts)
        latin = [_ALL_LATIN(text) is not None for text in texts]
        others = self._others.encode_all(text for text, plain in zip(texts, latin, strict=True) if not plain)
        for text, plain in zip(texts, latin, strict=True):
            yield self._latin.encode(text) if plain else next(others)


@functools.cache
def library_encoder(path: str) -> TextEncoder:
    """Encoder of a ``tokenizers`` JSON file; special tokens in a text are ordinary text."""
    return TextEncoder(path)


def _library_words(path: str) -> WordCache:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # A line break is a token where white space is kept; elsewhere a control character is.
    keeps_breaks = len(tokenizer.encode("\n", add_special_tokens=False).ids) == 1
    return WordCache(_between(tokenizer, "\n" if keeps_breaks else " \x01 "))
