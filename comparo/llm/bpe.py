"""Byte-pair encoding and decoding of whole text columns in NumPy.

Texts are cut into words, and each distinct word is encoded once. Many texts in
Western characters are cut together, in one array of their characters, and Arrow
finds their distinct words. The new words of many texts are encoded together:
their bytes lie in one flat array of symbols, and every round merges, in each
word, the neighbouring pair that the vocabulary learned first. Pairs are looked
up by binary search over sorted keys.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comparo.llm.text import arrow_rows, byte_alphabet

#: Characters of texts encoded together; a longer text is encoded alone.
GROUP_CHARACTERS = 1 << 20
#: Bytes that the worker process keeps of words already encoded.
CACHE_BYTES = 48 << 20
#: Longer words find their pairs by window, not by a minimum over the word.
LONG_WORD = 256
_NONE = np.int64(1 << 40)
#: Tells a special token from a word of the same letters: only white space follows
#: two spaces within a word.
_MARK = "  "
#: White space that follows a plain character starts a new word in any case.
_CUT = re.compile(r"(?<=[!-~À-ÿ])(?=[ \n])")
#: How a byte-level file without a pattern of its own cuts words.
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?[\p{L}]+| ?[\p{N}]+| ?[^\s\p{L}\p{N}]+|[\s]+(?![^\s])|[\s]+"
#: The letters, numbers and white space among the first 256 characters.
_CLASSES = {r"\p{L}": "a-zA-ZªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼½¾", r"\s": r" \t-\r\x85\xa0"}
#: Words as runs of letters, single digits, runs of marks and English endings.
_PLAIN_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: One byte for each letter and mark of Western European texts, typographic ones included.
_WESTERN = "cp1252"
_WESTERN_CHARACTERS = bytes(range(256)).decode(_WESTERN, "replace")
_WESTERN_LOWER = _WESTERN_CHARACTERS.lower().encode(_WESTERN, "replace")
#: Bytes of each character in UTF-8.
_WESTERN_SIZES = np.array([len(c.encode()) for c in _WESTERN_CHARACTERS])
_SPACE, _LETTER, _NUMBER, _SIGN = range(4)
_WESTERN_KINDS = np.array(
    [_SPACE if c in " \t\n\v\f\r\xa0" else {"L": _LETTER, "N": _NUMBER}.get(unicodedata.category(c)[0], _SIGN) for c in _WESTERN_CHARACTERS], np.uint8
)


def _binary(starts: np.ndarray, content: np.ndarray | bytes) -> pa.Array:
    """Byte strings that follow each other in ``content``."""
    return pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(content)])


def _western_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which characters of a lower-case Western text that ends with two spaces
    begin a word of ``_PLAIN_WORDS``, and which are in words."""
    kind = _WESTERN_KINDS[data]
    solid = kind != _SPACE
    first = solid & ((kind != np.append(np.uint8(_SPACE), kind[:-1])) | (kind == _NUMBER))
    # An apostrophe within a run of marks begins no ending.
    at = np.flatnonzero(first & (data == ord("'")))
    one, two = data[at + 1], data[at + 2]
    short = np.isin(one, list(b"stmd"))
    long = (np.isin(one, list(b"rv")) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))
    first[at[short | long] + 1] = False
    for after in (at[short] + 2, at[long] + 3):
        first[after] = solid[after]
    return first, solid


def _latin_pattern(spec: dict) -> re.Pattern | None:
    """What finds the words of a text in the first 256 characters, or ``None``
    where the file cuts them in a way unknown here."""
    cutters = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
    normalizers = (spec["normalizer"] or {}).get("normalizers", [spec["normalizer"]] if spec["normalizer"] else [])
    if any(c.get("add_prefix_space") for c in cutters):
        return None
    if len(cutters) == 1 and cutters[0]["use_regex"] and not normalizers:
        pattern = _BYTE_LEVEL
    elif len(cutters) == 2 and (cutters[0].get("behavior"), cutters[0].get("invert"), cutters[1].get("use_regex")) == ("Removed", True, False):
        if not {n["type"] for n in normalizers} <= {"NFC", "Lowercase", "Replace"} or any(n["pattern"] != {"Regex": r"\s+"} for n in normalizers if n["type"] == "Replace"):
            return None
        pattern = cutters[0]["pattern"]["Regex"]
    else:
        return None
    for name, characters in _CLASSES.items():
        pattern = pattern.replace(name, characters)
    return re.compile(pattern)


class Codec:
    """Encodes texts as the ``tokenizers`` library does with the same JSON file,
    without special tokens of its own.

    The file must hold a BPE model over bytes in which every token has one
    spelling, learned after its parts; other files raise ``ValueError``. With
    ``plain``, the strings of special tokens are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        self.normalizer, self.pre_tokenizer = (t := Tokenizer.from_str(tokenizer_json)).normalizer, t.pre_tokenizer
        added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.special = None if plain or not added else re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.added = {_MARK + text: np.array([i], "<u4").tobytes() for text, i in added.items()}

        suffix = model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        left, right = (np.array([vocabulary[p[i]] for p in pairs], np.int64) for i in (0, 1))
        learned = np.full(max(vocabulary.values()) + 1, -1)
        learned[made] = np.arange(len(made))
        ordered = len(np.unique(made)) == len(made) and (np.maximum(learned[left], learned[right]) < np.arange(len(made))).all()
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or "ByteLevel" not in json.dumps(spec["pre_tokenizer"]) or not ordered:
            raise ValueError("Not a byte-level BPE file whose tokens have one spelling each")
        keys = left << 32 | right
        self.ranks, self.made = np.argsort(keys), made
        self.keys = keys[self.ranks]
        self.longest = max(map(len, vocabulary))
        # Ids of single bytes inside a word and at its end.
        alphabet = byte_alphabet()
        self.inner, self.last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for c, b in alphabet.items():
            self.inner[b], self.last[b] = vocabulary[c], vocabulary[c + suffix]
        self.latin = _latin_pattern(spec)
        self.lower = '"Lowercase"' in json.dumps(spec["normalizer"])
        self.western = self.latin is not None and json.dumps(_PLAIN_WORDS) in json.dumps(spec["pre_tokenizer"])
        self.as_bytes = {ord(c): b for c, b in alphabet.items()}
        self.western_words = self.western_ids = pa.array([], pa.large_binary())
        self.new: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}
        self.held = 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the vocabulary learned each pair, or ``_NONE``."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE)

    def _lowest_near(self, rank: np.ndarray) -> np.ndarray:
        """The lowest rank as far on both sides as one token can reach. A pair
        with that rank is merged before anything else touches it."""
        reach, width = 2 * self.longest + 1, 1
        low = np.pad(rank, self.longest, constant_values=_NONE)
        while width < reach:
            step = min(width, reach - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        return low

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words until no known pair is left. ``word``
        holds each symbol's word number, in ascending order."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        inside = np.append(word[:-1] == word[1:], False)
        rank = np.where(inside, self._rank(symbols, np.append(symbols[1:], 0)), _NONE)
        alone = len(word) > 0 and word[0] == word[-1] and len(word) > LONG_WORD
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            finished = lowest == _NONE
            if finished.any():
                gone = np.repeat(finished, sizes)
                done.append((symbols[gone], word[gone]))
                symbols, word, rank = symbols[~gone], word[~gone], rank[~gone]
                if not len(symbols):
                    break
                lowest, sizes = lowest[~finished], sizes[~finished]
            at = np.flatnonzero((rank < _NONE) & (rank == (self._lowest_near(rank) if alone else np.repeat(lowest, sizes))))
            # In a run such as "aaaa" every other pair is merged, from the left.
            first = np.append(True, np.diff(at) != 1)
            run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            begun = (at[run] > 0) & (rank[at[run] - 1] == rank[at[run]])  # the run goes on to the left
            at = at[((np.arange(len(at)) - run) % 2 == 0) & ~begun]
            symbols[at] = self.made[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            for left in (at, at[at > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                joined = (right > left) & (word[left] == word[right])
                rank[left] = np.where(joined, self._rank(symbols[left], symbols[right]), _NONE)
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(parts) for parts in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _merge_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Ids of words whose UTF-8 bytes follow each other in ``data``, and
        where in these ids each word starts and the last one ends, in bytes."""
        symbols, ends, word = self.inner[data], np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        long = np.flatnonzero(sizes > LONG_WORD)
        if len(long):
            short = np.repeat(sizes <= LONG_WORD, sizes)
            groups = [short, *(slice(ends[i] - sizes[i], ends[i]) for i in long)]
            symbols, word = (np.concatenate(p) for p in zip(*(self.merge(symbols[g], word[g]) for g in groups)))
            order = np.argsort(word, kind="stable")
            symbols, word = symbols[order], word[order]
        else:
            symbols, word = self.merge(symbols, word)
        return symbols.astype("<u4").tobytes(), np.searchsorted(word, np.arange(len(sizes) + 1)) * 4

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        if not words:
            return iter(())
        spelled = [w.encode() for w in words]
        merged, cuts = self._merge_words(np.frombuffer(b"".join(spelled), np.uint8), np.fromiter(map(len, spelled), np.int64, len(words)))
        cuts = cuts.tolist()
        return ((w, merged[a:b]) for w, a, b in zip(words, cuts, cuts[1:]))

    def words(self, text: str) -> list[str]:
        """The words that a text is cut into, in their normal form."""
        try:
            if self.latin:
                text.encode("latin-1")
                return self.latin.findall(text.lower() if self.lower else text)
        except UnicodeEncodeError:
            chunks = _CUT.split(text)
            if len(chunks) > 1:
                return [w for c in chunks for w in self.words(c)]
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return [w.translate(self.as_bytes).encode("latin-1").decode() for w, _ in self.pre_tokenizer.pre_tokenize_str(text)]

    def _parts(self, text: str) -> list[str]:
        """Words and special tokens; the latter are in ``added``."""
        if not self.special or not self.special.search(text):
            return self.words(text)
        return [w for i, p in enumerate(self.special.split(text)) for w in ([_MARK + p] if i % 2 else self.words(p))]

    def _as_western(self, text: str) -> bytes | None:
        """The text in one byte per character, if it can be cut with others."""
        if not self.western or self.special and self.special.search(text):
            return None
        try:
            return text.encode("ascii" if text.isascii() else _WESTERN)
        except UnicodeEncodeError:
            return None

    def _encode_western(self, texts: list[bytes]) -> Iterator[bytes]:
        joined = b" ".join([*texts, b"  "])
        data = np.frombuffer(joined.translate(_WESTERN_LOWER) if self.lower else joined, np.uint8)
        first, solid = _western_words(data)
        # Words follow each other without a gap once white space is left out.
        letters = data[solid]
        words = _binary(np.append(np.flatnonzero(first[solid]), len(letters)), letters)
        # The words known already come first among the distinct ones.
        known = len(self.western_words)
        found = pa.concat_arrays([self.western_words, words]).dictionary_encode()
        distinct, indices, ids = found.dictionary, found.indices[known:], self.western_ids
        if len(distinct) > known:
            starts = np.frombuffer(distinct.buffers()[1], np.int64)[known : len(distinct) + 1]
            new = np.frombuffer(distinct.buffers()[2], np.uint8)[starts[0] : starts[-1]]
            sizes = np.add.reduceat(_WESTERN_SIZES[new], starts[:-1] - starts[0])
            merged, cuts = self._merge_words(np.frombuffer(new.tobytes().decode(_WESTERN).encode(), np.uint8), sizes)
            ids = pa.concat_arrays([ids, _binary(cuts, merged)])
        if distinct.nbytes + ids.nbytes > CACHE_BYTES // 6:
            # All words kept are hashed again with each group of texts, so few are.
            used = pa.array(np.unique(indices))
            self.western_words, self.western_ids = distinct.take(used), ids.take(used)
        else:
            self.western_words, self.western_ids = distinct, ids
        ids = ids.take(indices)
        ends = np.cumsum([0] + [len(t) + 1 for t in texts])
        cuts = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(np.flatnonzero(first), ends)].tolist()
        content = memoryview(ids.buffers()[2] or b"")
        return (bytes(content[a:b]) for a, b in zip(cuts, cuts[1:]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        western = [self._as_western(t) for t in texts]
        together = self._encode_western([w for w in western if w is not None]) if self.western else iter(())
        split = [self._parts(t) for t, w in zip(texts, western) if w is None]
        missing = set().union(*split) - self.new.keys()
        known = {w: i for w in missing if (i := self.old.get(w) or self.added.get(w))}
        known.update(self._encode_words(list(missing - known.keys())))
        self.new.update(known)
        self.held += sum([len(w) + len(i) + 150 for w, i in known.items()])
        alone = (b"".join([self.new[w] for w in words]) for words in split)
        out = [next(alone if w is None else together) for w in western]
        if self.held > CACHE_BYTES // 2:
            # Words still in use come back from the old ones.
            self.old = self.new if self.held < CACHE_BYTES else {}
            self.new, self.held = {}, 0
        return out


class Decoder:
    """The texts that the ids of a JSON file stand for, special tokens included."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"] | {a["content"]: a["id"] for a in spec["added_tokens"]}
        # Without a decoder in the file, tokens are shown as they are, with spaces between them.
        self.between = b"" if spec.get("decoder") else b" "
        as_bytes = {ord(c): b for c, b in byte_alphabet().items()}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token.encode() if self.between else token.translate(as_bytes).encode("latin-1")

    def decode(self, ids: bytes) -> str:
        return self.between.join([self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str, plain: bool = False) -> Codec:
    """The worker process's codec, which remembers words from task to task."""
    return Codec(tokenizer_json, plain)


@lru_cache(maxsize=1)
def decoder(tokenizer_json: str) -> Decoder:
    return Decoder(tokenizer_json)


def grouped(texts: pa.Array, characters: int = GROUP_CHARACTERS) -> Iterator[list[str]]:
    """The texts in order, in groups of bounded length; null becomes empty."""
    group, size = [], 0
    for text in (t for i in range(0, len(texts), 100) for t in texts.slice(i, 100).to_pylist()):
        if group and size + len(text or "") > characters:
            yield group
            group, size = [], 0
        group.append(text or "")
        size += len(group[-1])
    if group:
        yield group


def encode_texts(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row: the text's token ids as little-endian
    unsigned 32-bit integers. A null or empty text has none."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = codec(tokenizer_json)
        for b in batches:
            at = 0
            for texts in grouped(b.column("text")):
                yield arrow_rows(schema, [b.column("doc_id").slice(at, len(texts)), encoder.encode(texts)])
                at += len(texts)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``(doc_id, ids, text)``: the rows of ``encode_texts`` with the text that
    their ids stand for. Null ids give an empty text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = decoder(tokenizer_json)
        for b in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            yield arrow_rows(schema, [b.column("doc_id"), b.column("ids"), [tokens.decode(i or b"") for i in b.column("ids").to_pylist()]])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
