"""Small builders for test tables."""

from __future__ import annotations

import datetime as dt

from msgflow.schemas import MESSAGES_SCHEMA, STATUSES_SCHEMA

T0 = dt.datetime(2024, 2, 1, 12, 0, 0, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def message(id, uuid, direction="outbound", content="hi", sender="s:1", addressee="c:1", inserted=0.0, **kw):
    row = {f.name: None for f in MESSAGES_SCHEMA.fields}
    row.update(
        id=id,
        uuid=uuid,
        direction=direction,
        content=content,
        masked_from_addr=sender,
        masked_addressees=addressee,
        inserted_at=at(inserted) if isinstance(inserted, (int, float)) else inserted,
        updated_at=at(inserted) if isinstance(inserted, (int, float)) else T0,
    )
    row.update(kw)
    return tuple(row[f.name] for f in MESSAGES_SCHEMA.fields)


def status(id, message_id, status_value, seconds, message_uuid=None, number_id=1, inserted=None):
    row = {f.name: None for f in STATUSES_SCHEMA.fields}
    row.update(
        id=id,
        status=status_value,
        timestamp=at(seconds),
        uuid=f"00000000-0000-0000-0000-{id:012d}",
        message_uuid=message_uuid,
        message_id=message_id,
        number_id=number_id,
        inserted_at=at(seconds if inserted is None else inserted),
        updated_at=at(seconds),
    )
    return tuple(row[f.name] for f in STATUSES_SCHEMA.fields)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGES_SCHEMA)


def statuses_df(spark, rows):
    return spark.createDataFrame(rows, STATUSES_SCHEMA)


def uid(n: int) -> str:
    return f"{n:08x}-0000-4000-8000-{n:012x}"


def naive(ts: dt.datetime) -> dt.datetime:
    """A UTC time as collected from Spark (naive, in the UTC session zone)."""
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
