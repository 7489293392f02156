"""Declared table specs: Spark schema, keys, length limits and checks.

The catalogue is five typed relations plus the request logs the ingest
service receives.  Parquet does not enforce constraints, so the specs are
data that the constraint operators and quality checks read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: dict = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FILM_COLUMNS = ["film_id", "title", "release_date", "price", "rating", "user_rating"]

FILMS = TableSpec(
    "films",
    _schema(("film_id", T.LongType()), ("title", T.StringType()),
            ("release_date", T.DateType()), ("price", T.DecimalType(5, 2)),
            ("rating", T.StringType()), ("user_rating", T.DecimalType(2, 1))),
    primary_key=("film_id",),
    not_null=("film_id", "title"),
    max_lengths={"title": 255, "rating": 10},
)

ACTORS = TableSpec(
    "actors",
    _schema(("actor_id", T.LongType()), ("actor_name", T.StringType())),
    primary_key=("actor_id",),
    not_null=("actor_id", "actor_name"),
    max_lengths={"actor_name": 255},
)

FILM_ACTORS = TableSpec(
    "film_actors",
    _schema(("film_id", T.LongType()), ("actor_id", T.LongType())),
    primary_key=("film_id", "actor_id"),
    not_null=("film_id", "actor_id"),
    foreign_keys=(ForeignKey("film_id", "films", "film_id"),
                  ForeignKey("actor_id", "actors", "actor_id")),
)

FILM_CATEGORY = TableSpec(
    "film_category",
    _schema(("category_id", T.LongType()), ("film_id", T.LongType()),
            ("category_name", T.StringType())),
    primary_key=("category_id",),
    not_null=("category_id", "category_name"),
    max_lengths={"category_name": 50},
    foreign_keys=(ForeignKey("film_id", "films", "film_id"),),
)

USERS = TableSpec(
    "users",
    _schema(("id", T.LongType()), ("first_name", T.StringType()),
            ("last_name", T.StringType()), ("email", T.StringType()),
            ("date_of_birth", T.DateType())),
    primary_key=("id",),
    not_null=("id",),
    max_lengths={"first_name": 50, "last_name": 50, "email": 100},
)

# The destination's tables have the shape of their sources.
DEST_FILMS, DEST_ACTORS, DEST_FILM_ACTORS = (
    TableSpec(f"dest_{s.name}", s.schema, s.primary_key, s.not_null, s.max_lengths) for s in (FILMS, ACTORS, FILM_ACTORS))

REQUEST_SCHEMA = _schema(("request_id", T.LongType()),
                         ("received_at", T.TimestampType()),
                         ("payload", T.StringType()))

FILM_REQUESTS = TableSpec("film_requests", REQUEST_SCHEMA, not_null=("request_id", "payload"))
ACTOR_REQUESTS = TableSpec("actor_requests", REQUEST_SCHEMA, not_null=("request_id", "payload"))
LINK_REQUESTS = TableSpec("link_requests", REQUEST_SCHEMA, not_null=("request_id", "payload"))

# What writers changed in the source tables: a row per change and per commit.
SOURCE_CHANGES = TableSpec(
    "source_changes",
    _schema(("change_id", T.LongType()), ("txn_id", T.LongType()), ("op", T.StringType()),
            ("table_name", T.StringType()), ("row", T.StringType())),
    not_null=("change_id", "txn_id", "op"),
)

DAILY_STATS = TableSpec(
    "daily_stats",
    _schema(("date", T.DateType()), ("channel", T.StringType()),
            ("sales", T.DecimalType(12, 2)), ("orders", T.LongType()),
            ("customers", T.LongType())),
    not_null=("date", "channel"),
)

ORDERS = TableSpec(
    "orders",
    _schema(("o_orderkey", T.LongType()), ("o_custkey", T.LongType()),
            ("o_orderstatus", T.StringType()), ("o_totalprice", T.DoubleType()),
            ("o_orderdate", T.TimestampType()), ("o_orderpriority", T.StringType())),
    primary_key=("o_orderkey",),
)

# The five tables of the operational source database, parents first.
SOURCE_TABLES = (FILMS, ACTORS, FILM_ACTORS, FILM_CATEGORY, USERS)

SPECS = {s.name: s for s in (FILMS, ACTORS, FILM_ACTORS, FILM_CATEGORY, USERS, DEST_FILMS, DEST_ACTORS, DEST_FILM_ACTORS,
                             FILM_REQUESTS, ACTOR_REQUESTS, LINK_REQUESTS, SOURCE_CHANGES, DAILY_STATS, ORDERS)}


def spec(name: str) -> TableSpec:
    return SPECS[name]
