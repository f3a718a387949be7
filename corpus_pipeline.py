"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
that it keeps, with the same columns; the last returns packed sequences. Stages
are written as Parquet in between, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.llm.exact_dedup import exact_groups
from msgflow.llm.language import UNDETERMINED, identify_languages
from msgflow.llm.mixing import mix_sources
from msgflow.llm.near_duplicates import near_duplicate_groups
from msgflow.llm.packing import pack_documents
from msgflow.session import run_path


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told.

    A language is identified if it gets at least half of the probability; mixed
    or garbled text stays below. All texts with letters stay if no document
    names its language, so that there was nothing to learn from.
    """
    found = identify_languages(docs, learn_from=F.lit(True), with_row=True)
    told = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") >= 0.5)
    return found.where(F.col("row.text").rlike(r"\p{L}") & told).select("row.*")


def with_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``place, row``: each row with a key of its own, which repeated rows and rows without an identifier need.

    The key is a hash of the file and the row's number in it, so it stays the
    same however often the documents are read. Documents that don't come from
    files are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        path = run_path(spark, "placed")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.select(F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place"), F.struct("*").alias("row"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, one with the largest identifier."""
    keyed = with_places(spark, docs).withColumn("key", F.struct("row.doc_id", "place"))
    return exact_groups(keyed, "key", "row.text", with_row=True).where("kept").select("row.row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group, one with the smallest identifier."""
    placed, path = with_places(spark, docs), run_path(spark, "near")
    groups = near_duplicate_groups(placed.select("place", "row.text"), "place")
    groups.select(F.col("doc_id").alias("place"), "component_id").join(
        placed.select("place", "row.doc_id"), "place"
    ).write.parquet(path)
    members = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))
    stay = members.groupBy("component_id").agg(first.alias("first")).select("first.place")
    copies = members.join(stay, "place", "left_anti").select("place")
    return placed.join(copies, "place", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its target size; documents taken more than once are repeated."""
    taken = mix_sources(docs, with_row=True).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill training sequences with the token ids of all documents."""
    return pack_documents(docs)


STAGES = [
    ("identify language", keep_identified),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = run_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
