"""Words, UTF-8 bytes and token ids inside Arrow batches."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII characters that are neither letters nor digits become spaces;
#: every other byte, those of non-ASCII characters included, stays.
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def parts(rows: pa.RecordBatch | pa.Array, size: int = 500) -> Iterator[pa.RecordBatch | pa.Array]:
    """Consecutive slices of a batch or column. What a task makes of its rows
    takes several times their memory, so it is made slice by slice."""
    return (rows.slice(i, size) for i in range(0, len(rows), size))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null becomes empty."""
    return [b or b"" for b in column.cast(pa.large_binary()).to_pylist()]


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z
    in lower case."""
    return text.lower().translate(_SEPARATORS).split()


class BoundedCache(dict):
    """Computed values by key. When ``limit`` is reached the values become the
    old ones, of which those still in use return: a task that meets ever new
    words keeps to its memory, and frequent words stay."""

    limit = 150_000

    def __init__(self) -> None:
        self.old: dict = {}

    def compute(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


#: GPT-2's byte alphabet: printable Latin-1 characters stand for themselves,
#: the other bytes for the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of GPT-2's alphabet stands for."""
    return {chr(b): b for b in _PRINTABLE} | {chr(c): b for b, c in _BYTE_ALPHABET.items()}


class _Words(BoundedCache):
    """Token ids of lower-case words and runs of marks."""

    def __init__(self, model):
        super().__init__()
        self.model = model

    def compute(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_ALPHABET)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])


class Encoder(BoundedCache):
    """Token ids of whole texts from a ``tokenizers`` JSON file whose model
    never joins characters across a space.

    A text's ids are those of its space-separated chunks in turn, so each
    distinct chunk is encoded once and then looked up. ``words_alone`` says
    that the file lower-cases texts and encodes every run of letters by
    itself; such runs then go straight to the merge model, which is several
    times faster than the full call. The result is the same either way.
    """

    _letters = re.compile(r"[a-zA-ZÀ-ÖØ-öø-ÿ]+")

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.words = _Words(self.tokenizer.model)
        self.words_alone = all(s in tokenizer_json for s in ('"Lowercase"', '"</w>"', r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"))

    def compute(self, chunk: str) -> bytes:
        word = chunk.rstrip(".,;:!?")
        if self.words_alone and (word.isalpha() if word.isascii() else self._letters.fullmatch(word)):
            ids = self.words[word.lower()]
            return ids if len(word) == len(chunk) else ids + self.words[chunk[len(word) :]]
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def ids(self, text: bytes) -> np.ndarray:
        """Ids of one text as little-endian unsigned 32-bit integers."""
        chunks = text.decode("utf-8", "replace").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, chunks)), "<u4")


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The worker process's encoder, which remembers chunks from task to task."""
    return Encoder(tokenizer_json)


def arrow_rows(schema: pa.Schema, columns: Iterable[Iterable]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema
    )
