"""The platform's raw tables and a lazy bundle to hand them to reports.

Each table is read with its declared schema, so no file footers are sampled
for inference (which costs a listing-wide pass on a large folder) and column
pruning and filter pushdown apply from the first operator.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of each raw table, as DDL.  Timestamps are zone-less.
TABLE_SCHEMAS: dict[str, str] = {
    "ecosystem": "id bigint, name string",
    "users": ("id bigint, email string, created_at timestamp_ntz, verified_at timestamp_ntz, "
              "last_login timestamp_ntz, deleted_at timestamp_ntz"),
    "users_ecosystems": "user_id bigint, ecosystem_id bigint",
    "users_stakeholder_groups_profile": "user_id bigint, stakeholder_group_id bigint, label string",
    "track_visitors": ("id bigint, user_id bigint, first_visit_on timestamp_ntz, page_views_count bigint, "
                       "visits_count bigint, lifespan_days bigint"),
    "user_actions": "id bigint, user_id bigint, ecosystem_id bigint, action string, created_at timestamp_ntz",
    "platform_entities": "id bigint, entity_type string, created_at timestamp_ntz, deleted_at timestamp_ntz",
    "resources": ("id bigint, category_id bigint, category_name string, created_by bigint, "
                  "created_at timestamp_ntz, published_at timestamp_ntz, deleted_at timestamp_ntz"),
    "resources_ecosystems": "resource_id bigint, ecosystem_id bigint",
    "bookmarks": ("user_id bigint, ecosystem_id bigint, entity_type string, entity_id bigint, "
                  "created_at timestamp_ntz"),
    "track_search_results": ("ecosystem_id bigint, created_by bigint, query string, results_count bigint, "
                             "created_at timestamp_ntz"),
    "notification_user": ("id bigint, notification_id bigint, template string, user_id bigint, "
                          "sent_at timestamp_ntz"),
    "page_views": ("id bigint, visitor_id bigint, user_id bigint, ecosystem_id bigint, path string, referrer string, "
                   "viewed_at timestamp_ntz"),
    "notification_events": "id bigint, delivery_id bigint, event_type string, occurred_at timestamp_ntz",
}

# Columns each table promises never to hold NULL; the first one is the key
# where the table has one.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "ecosystem": ("id", "name"),
    "users": ("id", "email", "created_at"),
    "users_ecosystems": ("user_id", "ecosystem_id"),
    "users_stakeholder_groups_profile": ("user_id", "stakeholder_group_id", "label"),
    "track_visitors": ("id", "first_visit_on"),
    "user_actions": ("id", "created_at"),
    "platform_entities": ("id", "entity_type", "created_at"),
    "resources": ("id", "created_at"),
    "resources_ecosystems": ("resource_id", "ecosystem_id"),
    "bookmarks": ("entity_id", "entity_type", "created_at"),
    "track_search_results": ("created_at",),
    "notification_user": ("id", "notification_id"),
    "page_views": ("id", "path", "viewed_at"),
    "notification_events": ("id", "delivery_id", "event_type", "occurred_at"),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def _simple(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Raise unless ``df`` has exactly the declared columns and types of ``name``."""
    want, got = _simple(schema_of(name)), _simple(df.schema)
    if want != got:
        raise ValueError(f"{name}: schema {got} does not match the declared {want}")
    return df


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping from table name to DataFrame.

    ``Tables.from_folder`` reads ``<folder>/<name>.parquet``; ``Tables(frames)``
    wraps DataFrames a caller already has (catalog tables, test inputs).  A
    table is read only when a report asks for it.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None):
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._loader = loader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet",
                    verify: bool = False) -> "Tables":
        """Tables stored as ``<folder>/<name>.<fmt>`` (a file or a folder of parts).

        With ``verify`` the file footers are compared with the declared schema
        first; otherwise the declared schema is imposed directly.
        """
        root = folder.rstrip("/")

        def load(name: str) -> DataFrame:
            path = f"{root}/{name}.{fmt}"
            if verify:
                check_schema(spark.read.format(fmt).load(path), name)
            return spark.read.format(fmt).schema(schema_of(name)).load(path)

        return cls(loader=load)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Tables":
        prefix = f"{database}." if database else ""
        return cls(loader=lambda name: spark.table(prefix + name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None or name not in TABLE_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS if self._loader else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def replace(self, **frames: DataFrame) -> "Tables":
        """A bundle with some tables swapped (for instance a curated action log)."""
        out = Tables(dict(self._frames), self._loader)
        out._frames.update(frames)
        return out
