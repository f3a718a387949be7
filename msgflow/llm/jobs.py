"""Named corpus jobs over a folder of Parquet tables: ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.exact_dedup import exact_groups
from msgflow.llm.graph_search import nearest_neighbours
from msgflow.llm.language import identify_languages
from msgflow.llm.mixing import mix_sources
from msgflow.llm.near_duplicates import near_duplicate_groups
from msgflow.llm.packing import pack_documents
from msgflow.llm.personal_data import KINDS, personal_data
from msgflow.llm.quality import score_quality
from msgflow.llm.repeated_text import remove_repeats
from msgflow.llm.sharding import shuffle_into_shards
from msgflow.llm.warc import read_archives, write_archives
from msgflow.session import run_path
from msgflow.sources.tables import read_table


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text exactly, and which of them stays."""
    return exact_groups(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records that these hold."""
    path = run_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    page = lambda urn: F.regexp_extract(urn, r"<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    payload = F.when(F.col("record_type") == "response", F.sha1("payload")).otherwise(F.col("digest"))
    return read_archives(spark, path).select(
        page(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        payload.alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, a digest of the strict matches, and all spans."""
    as_text = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')"
    counts = [f"cast(size(filter(base, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in KINDS]
    return (
        personal_data(read_table(spark, data_dir, "documents"))
        .withColumn("base", F.expr("filter(spans, s -> s.base)"))
        .selectExpr(
            "doc_id",
            *counts,
            f"sha2(cast({as_text.format('base')} AS BINARY), 256) AS base_sha256",
            f"{as_text.format('spans')} AS spans",
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_languages(docs, learn_from=~held_out)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages that occur elsewhere too, with a digest of the rest."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"))
    return cut.withColumn("kept", F.sha2("kept", 256)).withColumnRenamed("kept", "kept_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, named by its smallest identifier."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good the text of each document is, learnt from simple labelers."""
    return score_quality(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document in a random order; shard sizes differ by one row at most."""
    return shuffle_into_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
