"""Packaged corpus jobs, each ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattspark.llm.collocations import collocations
from wattspark.llm.decontamination import find_benchmark
from wattspark.llm.near_duplicates import with_duplicate_groups
from wattspark.llm.packing import pack
from wattspark.llm.personal_data import KINDS, find_personal_data
from wattspark.llm.quality import fit_quality, with_quality, with_statistics
from wattspark.llm.sharding import shuffle_to_shards
from wattspark.llm.staging import written
from wattspark.llm.token_files import read_token_files, write_token_files
from wattspark.llm.toxicity import fit_toxicity, held_out, with_toxicity
from wattspark.llm.vector_duplicates import link_vectors
from wattspark.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies after a uniform shuffle into 40 shards of equal row counts."""
    shuffled = shuffle_to_shards(_table(spark, tables_dir, "documents"), 40)
    return shuffled.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files and check what is read back."""
    folder = run_folder(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, one row per piece."""
    return pack(_table(spark, tables_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one kept of each."""
    return with_duplicate_groups(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "group_id", "kept")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark, and the items they come from."""
    found = find_benchmark(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in each document: counts and digest of the standard forms, and all spans."""
    found = find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))
    ranks = F.transform("base_spans", lambda x: x["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled documents that aren't held out."""
    docs = _table(spark, tables_dir, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, _table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return link_vectors(_table(spark, tables_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the documents."""
    return collocations(_table(spark, tables_dir, "documents").select("lang", "text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from four fifths of the labelled documents."""
    docs = written(with_statistics(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text"), "document-statistics")
    labels = _table(spark, tables_dir, "labels")
    tested = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    return with_quality(docs, fit_quality(docs, labels.where(~tested))).select("doc_id", tested.alias("held_out"), "score", "predicted")
