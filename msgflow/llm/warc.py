"""Write web pages to WARC archives and read archives back by verified boundaries.

Archives are written as text files whose line separator is the blank line that
ends a record, so they are plain WARC files on any store Spark can reach. For
reading, Spark splits the files at every record magic, also at one that stands
inside a page. Each candidate names the offset of its successor. Only records
that the chain from the start of the file reaches are real; the others are page
text and go back into the payload that holds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgflow.session import run_path

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a NULL value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _page_urn(column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, refers_to`` of every page whose payload a page with a larger id also has."""
    repeated = (
        pages.where(F.col("n_bytes") >= least_bytes)
        .groupBy("sha", "n_bytes")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return (
        pages.select("page_id", "sha", "n_bytes")
        .join(repeated, ["sha", "n_bytes"])
        .where("page_id < refers_to")
        .groupBy("page_id")
        .agg(F.max("refers_to").alias("refers_to"))
    )


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_bytes: int = 1000,
    written_at: dt.datetime | None = None,
    compression: str = "gzip",
) -> None:
    """Write one record per page below ``path``, a folder that must not exist yet.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    largest identifier is written as a response and the others as revisits
    that refer to it. A NULL page is an empty payload; a page without an
    identifier is always a response; repeated rows are written repeatedly. An
    identifier should name one page; if it names several, they share one role.
    With ``compression="none"`` large archives can be read in parts.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.regexp_replace(url_col, r"[\x00-\x20]", "%20").alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha"),
        F.octet_length(payload).alias("n_bytes"),
    )
    date = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n_bytes").cast("string"),
        F.lit(END),
    )
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload").cast("string")))
    header = F.concat(
        F.lit(MAGIC),
        _field("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _page_urn("page_id")),
        _field("WARC-Refers-To", _page_urn("refers_to")),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(END),
    )
    # Written first, so that the size of this table, not of the pages, decides how Spark joins it.
    known = run_path(pages.sparkSession, "revisits")
    revisits(rows, least_bytes).write.parquet(known)
    records = (
        rows.join(pages.sparkSession.read.parquet(known), "page_id", "left")
        .withColumn("block", block)
        .select(F.concat(header, F.col("block")).alias("value"))
    )
    records.write.text(path, compression=compression, lineSep=END)


def _candidates(spark: SparkSession, path: str) -> DataFrame:
    """What stands between magics: ``file, start, next, run, leaves, value``.

    ``start`` is the offset of the magic before the text and ``next`` where the
    record would end by its own header, NULL if that has no length. A candidate
    whose successor is not the candidate behind it leaves its run.
    """
    order = Window.partitionBy("file").orderBy("block", "line")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    head = F.substring_index("value", END, 1)
    length = F.regexp_extract(head, r"(?i)\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*(?:\r\n|\z)", 1)
    return (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            (F.octet_length("value") + len(MAGIC)).alias("span"),
            (F.octet_length(head) + len(MAGIC) + 2 * len(END) + length.try_cast("long")).alias("size"),
            "value",
        )
        .withColumn("start", F.sum("span").over(before) - len(MAGIC))
        .withColumn("next", F.col("start") + F.col("size"))
        .withColumn("leaves", (~F.col("next").eqNullSafe(F.lead("start").over(order))).cast("int"))
        .withColumn("run", F.coalesce(F.sum(F.when(F.col("start").isNotNull(), F.col("leaves"))).over(before), F.lit(0)))
        .where("start IS NOT NULL")  # nothing stands before the first magic
        .select("file", "start", "next", "run", "leaves", "value")
    )


def reached_runs(candidates: DataFrame) -> DataFrame:
    """Where the chain from the start of a file enters runs: ``file, entries`` of ``(run, entry)``.

    A chain leaves a run only at its end. Pointers lead from there to the run
    where the chain goes on, and double their reach in every round until
    nothing new is reached.
    """
    runs = candidates.select("file", "start", "next", "run", "leaves").checkpoint()
    pointers = (
        runs.where("leaves = 1")
        .select("file", F.col("run").alias("from_run"), F.col("next").alias("start"))
        .join(runs.select("file", "start", "run"), ["file", "start"])
        .select("file", "from_run", "run", F.col("start").alias("entry"))
        .checkpoint()
    )
    reached = runs.groupBy("file").agg(F.min("run").alias("run"), F.min("start").alias("entry")).checkpoint()
    known, count = -1, reached.count()
    while count != known and not pointers.isEmpty():
        step = reached.select("file", F.col("run").alias("from_run")).join(pointers, ["file", "from_run"])
        reached = reached.union(step.select("file", "run", "entry")).distinct().checkpoint()
        onward = pointers.select("file", F.col("from_run").alias("run"), F.col("run").alias("to"), F.col("entry").alias("at"))
        pointers = (
            pointers.select("file", "from_run", "run")
            .join(onward, ["file", "run"])
            .select("file", "from_run", F.col("to").alias("run"), F.col("at").alias("entry"))
            .checkpoint()
        )
        known, count = count, reached.count()
    return reached.groupBy("file").agg(F.collect_list(F.struct("run", "entry")).alias("entries"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives below ``path``.

    Columns: ``file, offset, record_type, record_id, refers_to, url, digest,
    payload_bytes, payload``. ``payload`` is what follows the HTTP header, byte
    for byte; it is empty for a revisit, whose ``payload_bytes`` are those of
    the page it stands for. A chain that is broken or cut short ends at its
    last record. An uncompressed archive is read by several tasks at once, a
    compressed one by a single task.
    """
    candidates = _candidates(spark, path)
    in_file = Window.partitionBy("file").orderBy("start")
    real = F.exists("entries", lambda e: (e["run"] == F.col("run")) & (e["entry"] <= F.col("start")))
    whole = (  # one shuffle of the text, by file, serves the offsets, the join and the grouping
        candidates.join(reached_runs(candidates), "file")
        .withColumn("offset", F.last(F.when(real, F.col("start")), ignorenulls=True).over(in_file))
        .groupBy("file", "offset")
        .agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"))
        .select("file", "offset", F.array_join(F.col("parts.value"), MAGIC).alias("record"))
    )
    head = F.substring_index("record", END, 1)
    http = F.substring_index(F.col("block"), END, 1)
    named = lambda text, name: F.nullif(
        F.regexp_extract(text, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )
    return (
        whole.withColumn("head", head)
        .withColumn("size", named(F.col("head"), "Content-Length").try_cast("int"))
        .withColumn("block", F.expr(f"substring(cast(record AS BINARY), octet_length(head) + {len(END) + 1}, size)").cast("string"))
        .withColumn("http", http)
        .select(
            "file",
            "offset",
            named(F.col("head"), "WARC-Type").alias("record_type"),
            named(F.col("head"), "WARC-Record-ID").alias("record_id"),
            named(F.col("head"), "WARC-Refers-To").alias("refers_to"),
            named(F.col("head"), "WARC-Target-URI").alias("url"),
            F.substring_index(named(F.col("head"), "WARC-Payload-Digest"), ":", -1).alias("digest"),
            named(F.col("http"), "Content-Length").try_cast("long").alias("payload_bytes"),
            F.expr(f"substring(cast(block AS BINARY), octet_length(http) + {len(END) + 1})").alias("payload"),
        )
    )
