"""Small hand-built tables for edge-case tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from coinlens.sources.tables import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def ledger_row(i: int, user: int, amount, day: str, category="Food", created: str | None = None,
               description="shop", tagged=True) -> dict:
    return {
        "id": i, "user_id": user, "amount": m(amount), "description": description, "category": category,
        "date": d(day), "is_auto_tagged": tagged, "created_at": ts(created or f"{day}T12:00:00"),
    }


def users_table(spark: SparkSession, ids: list[int]) -> DataFrame:
    return table(spark, "users", [
        {"id": i, "name": f"User {i}", "email": f"u{i}@example.test", "created_at": ts("2024-01-01T00:00:00")}
        for i in ids
    ])
