"""Build small ``Tables`` bundles from rows for hand-worked cases."""

from __future__ import annotations

from datetime import datetime

from ecopulse.sources.tables import TABLE_SCHEMAS, Tables, schema_of


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def bundle(spark, **rows) -> Tables:
    """Every declared table, empty unless given; ``ecosystem`` defaults to A (1) and B (2)."""
    rows.setdefault("ecosystem", [(1, "A"), (2, "B")])
    frames = {name: spark.createDataFrame(rows.get(name, []), schema_of(name)) for name in TABLE_SCHEMAS}
    return Tables(frames)


def user(uid: int, created: str, verified: str | None = None, last_login: str | None = None,
         deleted: str | None = None, email: str | None = None):
    return (uid, email or f"user{uid}@example.test", ts(created), ts(verified) if verified else None,
            ts(last_login) if last_login else None, ts(deleted) if deleted else None)


def action(aid: int, uid: int | None, created: str, eco: int | None = 1, name: str | None = "view"):
    return (aid, uid, eco, name, ts(created))
