"""Keeping to what contacts agreed to."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgflow.operators.erasure import TABLES, marked_for_erasure, remaining_traces
from msgflow.plans.common import table
from msgflow.session import run_path
from msgflow.sources import fs
from msgflow.sources.versioned import VersionedTable

DEFAULT_ERASE_ON = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def erase_expired_consent(
    spark: SparkSession, data_dir: str, store_root: str | None = None, on: dt.datetime = DEFAULT_ERASE_ON
) -> DataFrame:
    """Erase everything held about contacts whose consent has ended, and list what was erased.

    All six tables are written without the erased rows as one version of the
    store at ``store_root``, which readers see only after a check that nothing
    is left. A store that has a version already is read in place of the data
    folder. The new version holds the list of erased rows, but none of them; the
    tables read here, and older versions, are for their owners to drop.
    """
    store = VersionedTable(spark, store_root or run_path(spark, "erased"))
    given = lambda name: store.read(part=name) if store.current_path() else table(spark, data_dir, name)
    marked_path, marked = run_path(spark, "marked"), {}
    for name, rows in marked_for_erasure({name: given(name) for name in TABLES}, on).items():
        rows.write.partitionBy("erased").parquet(f"{marked_path}/{name}")
        marked[name] = spark.read.schema(rows.schema).parquet(f"{marked_path}/{name}")
    side = lambda gone: {name: rows.where(F.col("erased") == gone).drop("erased") for name, rows in marked.items()}
    kept, erased = side(False), side(True)

    report = reduce(
        DataFrame.union,
        [
            rows.groupBy(F.col(rows.columns[0]).cast("string").alias("row_id"))
            .agg(F.count("*").alias("erased_rows"))
            .select(F.lit(name).alias("table_name"), "row_id", "erased_rows")
            for name, rows in erased.items()
        ],
    )
    staged = store.stage_parts({**kept, "report": report})
    written = {name: spark.read.parquet(f"{staged}/{name}") for name in TABLES}
    if traces := remaining_traces(written, erased):
        raise RuntimeError(f"{traces} rows still name erased contacts or messages; readers keep the previous tables")
    store.publish(staged)
    fs.remove_own(spark, marked_path)
    return store.read(part="report")
