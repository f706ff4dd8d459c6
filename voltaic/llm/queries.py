"""Jobs over a folder of text tables: ``(spark, tables_dir) -> DataFrame``.

They read ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``pages`` (``page_id``, ``url``) and
``benchmark`` (``item_id``, ``text``).  Those that encode text take the folder
of tokenizer files, by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm import minhash, secrets
from voltaic.llm.bpe import encode_texts
from voltaic.llm.decontaminate import find_leaks
from voltaic.llm.divergence import audit_sources
from voltaic.llm.host_reputation import filter_urls
from voltaic.llm.language import identify_languages, learn_languages
from voltaic.llm.perplexity import classify
from voltaic.llm.quality_rules import ablations, build_ledger, fails
from voltaic.llm.sharding import write_shards
from voltaic.llm.simhash import near_duplicates
from voltaic.llm.token_store import find_documents, read_ids, write_store
from voltaic.sources.tables import fresh_location, table_path

SHARDS = 24
#: Closes every document in the token store.
END_ID = 2
#: The longest rule that fits a page's host and path decides.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document: how many of each known form, a digest of those, and all spans."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    names = F.array(*(F.lit(kind) for kind in secrets.KINDS))
    spans = F.zip_with(
        F.arrays_zip("kinds", "starts"),
        "ends",
        lambda s, end: F.concat_ws(":", F.get(names, s["kinds"]), s["starts"].cast("string"), end.cast("string")),
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("kinds", lambda k: k == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    known = F.filter("span", lambda s: ~s.startswith("random:"))
    return found.withColumn("span", spans).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(F.array_join(known, ","), 256).alias("base_sha256"),
        F.array_join("span", ",").alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies that it belongs to."""
    groups = near_duplicates(spark, read(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the listed rules and its host's reputation.

    A page's outcome is bad if the document whose number ends its path is
    labelled as poor or toxic.
    """
    labels = read(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    number = F.expr(r"try_cast(regexp_extract(url, '://[^/?#]*/[a-z]+/([0-9]+)', 1) AS BIGINT)")
    pages = read(spark, tables_dir, "pages").select("page_id", "url", number.alias("doc_id"))
    return filter_urls(pages.join(labels, "doc_id", "left").select("page_id", "url", "bad"), URL_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality measurements of every document, and whether the current policy keeps it."""
    ledger = build_ledger(read(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "failures",
    )


def quality_rule_ablations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each rule of the current policy, how many documents fail it and how many it alone rejects."""
    return ablations(build_ledger(read(spark, tables_dir, "documents")), "v1")


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents into a new token store and read each one back by its key.

    Returns each document's place among all ids, their number and checksum.
    """
    folder = fresh_location(spark, "token-store")
    write_store(spark, read(spark, tables_dir, "documents"), tokenizer_path(tokenizer_dir), folder, END_ID)
    keys = spark.read.parquet(f"{folder}/keys").select("doc_id", "copy")
    ids = read_ids(folder, find_documents(spark, folder, keys))
    return ids.select("doc_id", "start", F.col("n").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that have a passage of a benchmark item, word for word or edited."""
    return find_leaks(spark, read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = read(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(spark, docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def perplexity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted ones, and whether it is kept."""
    trusted = trusted_documents(read(spark, tables_dir, "labels"))
    return classify(spark, read(spark, tables_dir, "documents"), trusted)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into new shards of equal row counts and read each one back from there.

    Returns each document's place, with the size and checksum of the text found in it.
    """
    folder = fresh_location(spark, "document-shards")
    stored = write_shards(spark, read(spark, tables_dir, "documents"), SHARDS, folder)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: the number of ids, and digests of ids and text."""
    decoded = encode_texts(read(spark, tables_dir, "documents"), tokenizer_path(tokenizer_dir), decode=True)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of documents that each one shares most of its word pairs with, and which of them is kept."""
    return minhash.near_duplicates(spark, read(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from other sources and from its language as a whole."""
    return audit_sources(spark, read(spark, tables_dir, "documents"))
