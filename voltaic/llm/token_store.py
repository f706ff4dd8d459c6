"""Token ids in binary files, found by document key through a minimal perfect hash.

Layout of a store's folder:

``ids/*.bin``  one file for each shard: the ids of its documents one after the
               other, as little-endian unsigned numbers of ``width`` bytes
``keys``       Parquet: every stored document's key, place and number of ids
``shards``     Parquet: each shard's file and the ids of all shards before it
``index``      Parquet: the hash index in buckets, one row each

A bucket's index sends each of its keys to a slot of its own, without gaps, and
stores no keys: only a 32-bit fingerprint of each, so that an unknown key is
recognised.  A lookup reads one bucket, one slot and one range of one file.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid

import numpy as np
import pandas as pd
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voltaic.llm.batches import map_batches
from voltaic.llm.bpe import COMMON_CHARACTERS, WORDS, byte_characters, read_vocabulary
from voltaic.llm.pieces import Numbering, PieceEncoder, gather, kept_by_worker, slices

BUCKET_KEYS = 50_000
#: Rounds of the hash; each leaves about two fifths of its keys to the next one.
MOST_ROUNDS = 100
PLACE = np.dtype([("fingerprint", "<u4"), ("shard", "<i4"), ("at", "<i8"), ("n", "<i8")])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers; different ones stay different."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def key_hash(doc_id: pd.Series, copy: pd.Series) -> np.ndarray:
    """A hash of (``doc_id``, ``copy``) that differs wherever only the id or only the copy differs."""
    ids = doc_id.fillna(0).astype("int64").to_numpy().view(np.uint64)
    copies = (2 * copy + doc_id.isna()).astype("int64").to_numpy().view(np.uint64)
    return mix(mix(ids) + copies * np.uint64(0x9E3779B97F4A7C15))


def build_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The rounds of a minimal perfect hash for distinct keys, and each key's slot.

    In each round the keys left are thrown at twice as many bits.  Those that
    land alone set their bit and are done.  A key's slot is the number of set
    bits before its own.
    """
    rounds, left, slots, taken = [], np.arange(len(keys)), np.empty(len(keys), np.int64), 0
    while len(left):
        if len(rounds) == MOST_ROUNDS:
            raise ValueError("two keys have the same 64-bit hash")
        bit = throw(keys[left], len(rounds), 2 * len(left))
        alone = np.bincount(bit, minlength=2 * len(left)) == 1
        slots[left] = np.where(alone[bit], taken + np.cumsum(alone)[bit] - 1, -1)
        taken += np.count_nonzero(alone)
        left = left[~alone[bit]]
        rounds.append(alone)
    return rounds, slots


def throw(keys: np.ndarray, turn: int, bits: int) -> np.ndarray:
    """The bit that each key falls on in a round."""
    step = np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(keys + step) % np.uint64(bits)).astype(np.int64)


def find_slots(rounds: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; an unknown one gets any slot or -1."""
    slots, left, taken = np.full(len(keys), -1), np.arange(len(keys)), 0
    for turn, alone in enumerate(rounds):
        bit = throw(keys[left], turn, len(alone))
        hit = alone[bit]
        slots[left[hit]] = taken + np.cumsum(alone)[bit[hit]] - 1
        taken += np.count_nonzero(alone)
        left = left[~hit]
    return slots


def library_encoder(source: str):
    """Encodes a list of texts with the tokenizers library, as ``PieceEncoder`` asks for it.

    The library spends most of its time on each text, so its model is given the
    distinct words instead.  Texts with added tokens, or with characters whose
    class depends on the version of Unicode, are left to the library whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    settings = json.loads(source)
    splitter = settings["pre_tokenizer"] or {}
    by_words = settings["normalizer"] is None and splitter.get("type") == "ByteLevel"
    by_words = by_words and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    added = [re.escape(token["content"]) for token in settings["added_tokens"]]
    left_whole = re.compile("|".join([f"[{COMMON_CHARACTERS}-\U0010ffff]", *added]) if by_words else "").search
    find_words, tokenize, characters = regex.compile(WORDS).findall, tokenizer.model.tokenize, byte_characters()

    def ids_of(word: str | tuple[str]) -> list[int]:
        if isinstance(word, tuple):
            return tokenizer.encode(word[0], add_special_tokens=False).ids
        return [token.id for token in tokenize(word.encode().decode("latin-1").translate(characters))]

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        numbers = Numbering()
        number = numbers.__getitem__
        # One flat list and not one for each text: Python would go through them all again and again in search of garbage.
        flat, ends = [], [0]
        for text in texts:
            flat += [number((text,))] if left_whole(text) else map(number, find_words(text))
            ends.append(len(flat))
        ids, word_ends = [], [0]
        for word in numbers:
            ids += ids_of(word)
            word_ends.append(len(ids))
        starts, sizes = np.array(word_ends[:-1], np.int64), np.diff(word_ends)
        flat = np.array(flat, np.int64)
        before = np.append(0, np.cumsum(sizes[flat]))
        return gather(starts[flat], sizes[flat], np.array(ids, np.int32)), np.diff(before[ends])

    return encode


def write_store(spark: SparkSession, docs: DataFrame, tokenizer: str, folder: str, end_id: int, width: int = 2) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and store the ids under ``folder``.

    ``tokenizer`` is a file of the tokenizers library with a byte-level
    vocabulary.  Documents lie in ascending order of ``doc_id``, each closed by
    ``end_id``; a null or empty text is that id alone.  ``width`` is 2 or 4
    bytes an id.  Rows without a ``doc_id`` come first.  Rows that share one are
    all stored, in the order of their texts, as copies 0, 1, 2 and so on.  The
    folder must be new and one that all executors reach: a local, HDFS, S3 or
    GCS path.  A task that runs again writes a file of a new name, and only the
    files of tasks that Spark has committed are listed.
    """
    source = spark.sparkContext.broadcast(read_vocabulary(tokenizer))
    if not end_id < 256**width or not Tokenizer.from_str(source.value).get_vocab_size() <= 256**width:
        raise ValueError(f"the vocabulary does not fit into {width} bytes an id")

    def run(batches):
        name = f"encoder {hashlib.sha256(source.value.encode()).hexdigest()}"
        encode = kept_by_worker(name, lambda: PieceEncoder(library_encoder(source.value)))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/ids", recursive=True)
        shard, file = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.bin"
        at, last, copy, out = 0, (), 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{root}/ids/{file}")
            texts, sizes = batch.column(1).to_pylist(), [np.empty(0, np.int64)]
            for part in slices(texts):
                ids, offsets = encode(texts[part])
                out.write(np.insert(ids, offsets[1:], end_id).astype(f"<u{width}").tobytes())
                sizes.append(np.diff(offsets) + 1)
            doc_ids, copies = batch.column(0).to_pylist(), []
            for doc_id in doc_ids:
                copy = copy + 1 if last == (doc_id,) else 0
                last = (doc_id,)
                copies.append(copy)
            sizes = np.concatenate(sizes)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            if batch.num_rows:
                yield {"doc_id": doc_ids, "copy": copies, "shard": [shard] * len(copies), "file": [file] * len(copies), "at": starts, "n": sizes}
        if out:
            out.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    columns = {"doc_id": "long", "copy": "long", "shard": "int", "file": "string", "at": "long", "n": "long"}
    map_batches(ordered, columns, run).write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = keys.groupBy("shard", "file").agg(F.sum("n").alias("n"))
    shards.select("shard", "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.lit(width).alias("width")).write.parquet(f"{folder}/shards")
    buckets = keys.count() // BUCKET_KEYS + 1

    def index(group: pd.DataFrame) -> pd.DataFrame:
        hashes = key_hash(group["doc_id"], group["copy"])
        rounds, slots = build_hash(hashes)
        places = np.empty(len(group), PLACE)
        places["fingerprint"][slots] = hashes >> np.uint64(32)
        for name in ("shard", "at", "n"):
            places[name][slots] = group[name]
        sizes = np.array([len(alone) for alone in rounds], "<i8")
        bits = np.packbits(np.concatenate(rounds)).tobytes()
        return pd.DataFrame({"bucket": [group["bucket"][0]], "sizes": [sizes.tobytes()], "bits": [bits], "places": [places.tobytes()]})

    keyed = keys.select(bucket_of(buckets).alias("bucket"), "doc_id", "copy", "shard", "at", "n")
    indexed = keyed.groupBy("bucket").applyInPandas(index, "bucket long, sizes binary, bits binary, places binary")
    indexed.withColumn("buckets", F.lit(buckets)).write.parquet(f"{folder}/index")


def bucket_of(buckets):
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(buckets))


def find_documents(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Look up ``keys`` (``doc_id``, ``copy``) in a store's index.

    Returns (``doc_id``, ``copy``, ``file``, ``width``, ``at``, ``n``, ``start``)
    for those it has: the range of ids in the shard's file, and the number of
    ids before it in the whole store.  An unknown key is left out, but for one
    in four billion whose fingerprint happens to fit.
    """
    index = spark.read.parquet(f"{folder}/index")
    first = index.select("buckets").first()
    wanted = keys.select(F.col("doc_id").cast("long"), F.col("copy").cast("long"))
    wanted = wanted.withColumn("bucket", bucket_of(first["buckets"] if first else 1))

    def look_up(group: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        if group.empty or bucket.empty:
            return pd.DataFrame({name: [] for name in ("doc_id", "copy", "shard", "at", "n")})
        part = bucket.iloc[0]
        sizes = np.frombuffer(part["sizes"], "<i8")
        bits = np.unpackbits(np.frombuffer(part["bits"], np.uint8), count=sizes.sum()).astype(bool)
        hashes = key_hash(group["doc_id"], group["copy"])
        slots = find_slots(np.split(bits, np.cumsum(sizes)[:-1]), hashes)
        places = np.frombuffer(part["places"], PLACE)[slots]
        known = (slots >= 0) & (places["fingerprint"] == hashes >> np.uint64(32))
        found = group.loc[known, ["doc_id", "copy"]]
        return found.assign(**{name: places[name][known] for name in ("shard", "at", "n")})

    found = wanted.groupBy("bucket").cogroup(index.groupBy("bucket")).applyInPandas(look_up, "doc_id long, copy long, shard int, at long, n long")
    shards = spark.read.parquet(f"{folder}/shards")
    return found.join(shards, "shard").select("doc_id", "copy", "file", "width", "at", "n", (F.col("start") + F.col("at")).alias("start"))


def read_ids(folder: str, places: DataFrame) -> DataFrame:
    """Read the ids at ``places``, as ``find_documents`` returns them.

    Returns (``doc_id``, ``copy``, ``start``, ``n``, ``ids``), the ids as
    little-endian unsigned 32-bit numbers.  Places are read in the order in
    which they lie in their files.
    """

    def run(batches):
        store, root = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            rows = batch.to_pydict()
            ids = []
            for wanted, width, at, n in zip(rows["file"], rows["width"], rows["at"], rows["n"]):
                if wanted != name:
                    name, file = wanted, store.open_input_file(f"{root}/ids/{wanted}")
                ids.append(np.frombuffer(file.read_at(n * width, at * width), f"<u{width}").astype("<u4").tobytes())
            yield {"doc_id": rows["doc_id"], "copy": rows["copy"], "start": rows["start"], "n": rows["n"], "ids": ids}

    pages = places.withColumn("page", F.floor(F.col("at") / 10_000_000))
    ordered = pages.repartition("file", "page").sortWithinPartitions("file", "at").drop("page")
    return map_batches(ordered, {"doc_id": "long", "copy": "long", "start": "long", "n": "long", "ids": "binary"}, run)

