"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on what the stage before
it has kept.  All but the last return the columns of ``documents``.  Rows are
dropped by ``doc_id``; those without one stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.llm.bpe import encode_texts
from voltaic.llm.decontaminate import find_leaks
from voltaic.llm.perplexity import classify
from voltaic.llm.queries import read, tokenizer_path, trusted_documents
from voltaic.llm.secrets import redact_secrets
from voltaic.llm.simhash import near_duplicates
from voltaic.sources.tables import cut_lineage


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``dropped``."""
    return docs.join(dropped.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled as good."""
    verdicts = classify(spark, docs, trusted_documents(read(spark, tables_dir, "labels")))
    return without(docs, verdicts.where("not kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near copies keep the document with the smallest id, and of rows that repeat an id keep one."""
    groups = near_duplicates(spark, docs, shingle_words=3, max_bits=3)
    numbered = without(docs.where("doc_id is not null"), groups.where("doc_id <> component_id"))
    return numbered.dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that have a passage of a benchmark item."""
    return without(docs, find_leaks(spark, docs, read(spark, tables_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, and the text that they decode to."""
    return encode_texts(docs, tokenizer_path(), decode=True)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", redact),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` of a folder of tables."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
