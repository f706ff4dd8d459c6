"""Byte-pair encoding and decoding with an index of the positions of every pair.

The distinct pieces of a batch of texts lie in one array of symbols.  An index
maps each pair that the vocabulary can merge to all its positions.  The active
ranks are applied in ascending order, each at all its positions at once, and
the pairs that arise beside them join the lists of their own ranks.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltaic.llm.batches import map_batches
from voltaic.llm.pieces import Numbering, PieceEncoder, gather, slices

#: How byte-level vocabularies cut a text into words before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From here on the classes of characters depend on the version of Unicode, so the tokenizer's own splitter is asked.
COMMON_CHARACTERS = "Ԁ"


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def distinct(positions: np.ndarray) -> np.ndarray:
    """The distinct positions in ascending order."""
    positions = np.sort(positions)
    return positions[np.append(True, positions[1:] != positions[:-1])[: len(positions)]]


class Vocabulary:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizers file."""

    def __init__(self, source: str):
        data = json.loads(source)
        self.splitter = Tokenizer.from_str(source).pre_tokenizer
        self.added = {token["content"]: token["id"] for token in data["added_tokens"]}
        vocabulary = data["model"]["vocab"]
        characters = byte_characters()
        self.byte_of = {c: b for b, c in enumerate(characters)}
        self.id_of_byte = np.array([vocabulary[c] for c in characters], np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocabulary[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        pair_keys = self.left << 32 | self.right
        self.rank_of_key = np.argsort(pair_keys, kind="stable")
        self.sorted_keys = pair_keys[self.rank_of_key]
        self.texts = {i: bytes(self.byte_of[c] for c in token) for token, i in vocabulary.items()}
        self.texts |= {i: token.encode() for token, i in self.added.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")" if self.added else "(?!)")
        self.find_words = regex.compile(WORDS).findall

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols; -1 for those that never merge."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.sorted_keys, key), len(self.sorted_keys) - 1)
        return np.where(self.sorted_keys[at] == key, self.rank_of_key[at], -1)

    def words(self, text: str) -> list[bytes]:
        """The words of a text without added tokens, in UTF-8."""
        if max(text, default="") < COMMON_CHARACTERS:
            return [word.encode() for word in self.find_words(text)]
        return [bytes(map(self.byte_of.__getitem__, word)) for word, _ in self.splitter.pre_tokenize_str(text)]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode distinct words: their ids in one array, and the number of each word's ids."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.id_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        n = len(symbols)
        ends = np.cumsum(sizes)
        after = np.arange(1, n + 1)
        after[ends[sizes > 0] - 1] = -1
        before = np.arange(-1, n - 1)
        before[(ends - sizes)[sizes > 0]] = -1
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Add the pairs that begin at these positions to the lists of their ranks."""
            rank = self.ranks(symbols[at], symbols[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, found in zip(rank[starts].tolist(), np.split(at, starts[1:])):
                if r not in positions:
                    positions[r] = []
                    heapq.heappush(active, r)
                positions[r].append(found)

        index(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            at = distinct(np.concatenate(positions.pop(r)))
            # Some pairs have gone since: one of their symbols was merged with its other neighbour.
            at = at[(symbols[at] == self.left[r]) & (after[at] >= 0)]
            at = at[symbols[after[at]] == self.right[r]]
            if self.left[r] == self.right[r] and len(at) > 1:
                # Of overlapping pairs, as in "aaa", every second one counts, from the left.
                chain = np.append(True, after[at[:-1]] != at[1:])
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(chain, place, 0))) % 2 == 0]
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[r], -1
            after[at] = following = after[gone]
            before[following[following >= 0]] = at[following >= 0]
            previous = before[at]
            index(distinct(np.concatenate([previous[previous >= 0], at[following >= 0]])))
        kept = symbols >= 0
        counts = np.append(0, np.cumsum(kept))
        return symbols[kept].astype(np.int32), counts[ends] - counts[ends - sizes]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the number of each text's ids.

        Each distinct word is merged once; added tokens stand for themselves.
        """
        numbers, rows, added = Numbering(), [], {}
        for text in texts:
            row = []
            for k, part in enumerate(self.cut.split(text)):
                if k % 2:
                    row.append(number := numbers[(part,)])
                    added[number] = self.added[part]
                else:
                    row += map(numbers.__getitem__, self.words(part))
            rows.append(row)
        ids, sizes = self.merge([b" " if isinstance(word, tuple) else word for word in numbers])
        starts = np.cumsum(sizes) - sizes
        ids[starts[list(added)]] = list(added.values())
        flat = np.fromiter((number for row in rows for number in row), np.int64)
        counts = np.append(0, np.cumsum([len(row) for row in rows])).astype(np.int64)
        before = np.append(0, np.cumsum(sizes[flat]))
        return gather(starts[flat], sizes[flat], ids), np.diff(before[counts])


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


class Decoder:
    """Turns ids back into text."""

    def __init__(self, texts: dict[int, bytes]):
        table = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.sizes = np.array([len(text) for text in table])
        self.starts, self.bytes = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(table), np.uint8)

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts of all rows; row k has the ids from ``offsets[k]`` to ``offsets[k + 1]``."""
        known = (ids >= 0) & (ids < len(self.sizes))
        ids = np.where(known, ids, 0)
        sizes = np.where(known, self.sizes[ids], 0)
        text = gather(self.starts[ids], sizes, self.bytes).tobytes()
        at = np.append(0, np.cumsum(sizes))[offsets].tolist()
        return [text[begin:end].decode("utf-8", "replace") for begin, end in zip(at, at[1:])]


def list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def encode_texts(docs: DataFrame, tokenizer: str, decode: bool = False) -> DataFrame:
    """(``doc_id``, ``ids``) of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the tokenizers
    library's format; the ids are those that library gives without special
    tokens around the text.  An added token inside a text is encoded as itself.
    A null or empty text has no ids.  With ``decode`` the ids are also decoded
    again, as by ``decode_ids``, into ``text``.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches):
        vocabulary = Vocabulary(source.value)
        encode, to_text = PieceEncoder(vocabulary.encode), Decoder(vocabulary.texts)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in slices(texts):
                ids, offsets = encode(texts[part])
                rows = {"doc_id": batch.column(0)[part], "ids": list_array(ids, offsets)}
                yield rows | {"text": to_text(ids, offsets)} if decode else rows

    columns = {"doc_id": "long", "ids": "array<int>"} | ({"text": "string"} if decode else {})
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), columns, run)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """(``doc_id``, ``ids``, ``text``) of every row of ``encoded`` (``doc_id``, ``ids``).

    Added tokens are written out.  Ids that end inside a character give the
    replacement character there; unknown ids give nothing.  Null ids give an empty text.
    """
    source = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))

    def run(batches):
        to_text = Decoder(Vocabulary(source.value).texts)
        for batch in batches:
            rows = [np.array(ids or [], np.int64) for ids in batch.column(1).to_pylist()]
            offsets = np.append(0, np.cumsum([len(row) for row in rows])).astype(np.int64)
            texts = to_text(np.concatenate([*rows, np.empty(0, np.int64)]), offsets)
            yield {"doc_id": batch.column(0), "ids": batch.column(1), "text": texts}

    columns = {"doc_id": "long", "ids": "array<int>", "text": "string"}
    return map_batches(encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")), columns, run)
