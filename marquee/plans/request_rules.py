"""Single rules of request validation, each as its own report.

These expose one step of the ingest judges at a time -- body parsing,
required keys, date and decimal coercion, length, not-null and range
checks, key assignment and key constraints -- over the request logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.coerce import fit_varchar, parse_iso_date, varchar_overflow
from marquee.functions.requests import (
    KEYS_COL, JsonField, body_status, first_missing, with_fields, with_parsed_body,
)
from marquee.operators.constraints import assign_dense_ids, flag_missing_parent, flag_repeated_keys, max_key
from marquee.plans.requests import FILM_FIELDS, TITLE_LIMIT
from marquee.session import checkpoint_root, materialize
from marquee.sources.tables import read_table


def _rule(log: DataFrame, keys: list[str], keep: Column | None, *columns: Column) -> DataFrame:
    """Parse each body once, keep the rows ``keep`` selects, one per request_id.

    The parsed columns are projected before the de-duplication, so the
    filter sits above an aggregate and is not pushed down into (and
    repeated inside) the JSON parsing.
    """
    p = with_fields(with_parsed_body(log.select("request_id", "received_at", "payload")), keys)
    p = p.withColumn("_status", body_status())
    keep = F.lit(True) if keep is None else keep
    out = p.select("request_id", keep.alias("_keep"), *columns).dropDuplicates(["request_id"])
    return out.where(F.col("_keep")).drop("_keep")


def _is_object():
    """Valid JSON (no repeated key) whose top level is an object."""
    return (F.col("_status") != F.lit("malformed_json")) & F.col(KEYS_COL).isNotNull()


def request_parse(log: DataFrame) -> DataFrame:
    """Status of each body and its five film fields as text."""
    ok = F.col("_status") == F.lit("ok")
    return _rule(log, FILM_FIELDS, None, F.col("_status").alias("status"),
                 *[F.when(ok, JsonField(k).text).alias(k) for k in FILM_FIELDS])


def required_fields(log: DataFrame) -> DataFrame:
    """The first required film key each non-empty object lacks (NULL if none)."""
    return _rule(log, [], F.col("_status") == F.lit("ok"), first_missing(FILM_FIELDS).alias("missing"))


def parse_release_dates(log: DataFrame) -> DataFrame:
    date = JsonField("release_date")
    return _rule(log, ["release_date"], _is_object() & date.is_string,
                 date.string_value.alias("raw_date"),
                 parse_iso_date(date.string_value).alias("parsed_date"))


def coerce_prices(log: DataFrame) -> DataFrame:
    price = JsonField("price")
    value = price.decimal(5, 2)
    return _rule(log, ["price"], _is_object() & price.present & ~price.is_null,
                 value.alias("price"), value.isNotNull().alias("ok"))


def enforce_title_length(log: DataFrame) -> DataFrame:
    title = JsonField("title")
    text = title.string_value
    return _rule(log, ["title"], _is_object() & title.is_string,
                 fit_varchar(text, TITLE_LIMIT).alias("stored_title"),
                 varchar_overflow(text, TITLE_LIMIT).alias("rejected"))


def enforce_title_not_null(log: DataFrame) -> DataFrame:
    title = JsonField("title")
    return _rule(log, ["title"], (F.col("_status") == F.lit("ok")) & title.present,
                 title.is_null.alias("rejected"))


def enforce_score_check(log: DataFrame) -> DataFrame:
    score = JsonField("user_rating")
    value = score.decimal(2, 1)
    considered = _is_object() & score.present & (score.is_null | value.isNotNull())
    return _rule(log, ["user_rating"], considered, value.alias("user_rating"),
                 F.coalesce(value.between(1, 5), F.lit(True)).alias("passes"))


def _link_ids(log: DataFrame, allow_null: bool) -> DataFrame:
    film, actor = JsonField("film_id"), JsonField("actor_id")
    if allow_null:
        usable = lambda f: f.present & (f.is_null | f.whole_number.isNotNull())
    else:
        usable = lambda f: f.whole_number.isNotNull()
    # The key checks read these rows more than once: parse them once.
    return materialize(_rule(log, ["film_id", "actor_id"], _is_object() & usable(film) & usable(actor),
                             film.whole_number.alias("film_id"),
                             actor.whole_number.alias("actor_id")), "link-ids")


def enforce_link_primary_key(log: DataFrame, film_actors: DataFrame) -> DataFrame:
    """Link requests flagged when their pair is stored or was sent earlier."""
    ids = _link_ids(log, allow_null=False)
    flagged = flag_repeated_keys(ids, ["film_id", "actor_id"], "request_id", film_actors, "duplicate")
    return flagged.select("request_id", "film_id", "actor_id", "duplicate")


def enforce_link_foreign_key(log: DataFrame, films: DataFrame, actors: DataFrame) -> DataFrame:
    """Link requests flagged when a non-NULL id has no parent row."""
    ids = _link_ids(log, allow_null=True)
    flagged = flag_missing_parent(ids, "film_id", films, "film_id", "missing_film")
    flagged = flag_missing_parent(flagged, "actor_id", actors, "actor_id", "missing_actor")
    return flagged.select("request_id", "film_id", "actor_id", "missing_film", "missing_actor",
                          (F.col("missing_film") | F.col("missing_actor")).alias("rejected"))


def serial_keys(log: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Dense new ids above the target's largest ``key``, in request_id order."""
    checkpoint_root(log.sparkSession)
    ids = log.select("request_id").distinct()
    base = max_key(target, key)
    return assign_dense_ids(ids, "request_id", base, "new_id").select("request_id", "new_id")


# -- queries over a folder of stored tables -----------------------------------

def request_parse_query(spark: SparkSession, root: str) -> DataFrame:
    return request_parse(read_table(spark, root, "film_requests"))


def required_fields_query(spark: SparkSession, root: str) -> DataFrame:
    return required_fields(read_table(spark, root, "film_requests"))


def parse_iso_date_query(spark: SparkSession, root: str) -> DataFrame:
    return parse_release_dates(read_table(spark, root, "film_requests"))


def coerce_decimal_query(spark: SparkSession, root: str) -> DataFrame:
    return coerce_prices(read_table(spark, root, "film_requests"))


def enforce_varchar_query(spark: SparkSession, root: str) -> DataFrame:
    return enforce_title_length(read_table(spark, root, "film_requests"))


def enforce_not_null_query(spark: SparkSession, root: str) -> DataFrame:
    return enforce_title_not_null(read_table(spark, root, "film_requests"))


def enforce_check_query(spark: SparkSession, root: str) -> DataFrame:
    return enforce_score_check(read_table(spark, root, "film_requests"))


def enforce_primary_key_query(spark: SparkSession, root: str) -> DataFrame:
    return enforce_link_primary_key(read_table(spark, root, "link_requests"),
                                    read_table(spark, root, "film_actors"))


def enforce_foreign_key_query(spark: SparkSession, root: str) -> DataFrame:
    return enforce_link_foreign_key(read_table(spark, root, "link_requests"),
                                    read_table(spark, root, "films"), read_table(spark, root, "actors"))


def serial_keys_query(spark: SparkSession, root: str) -> DataFrame:
    return serial_keys(read_table(spark, root, "actor_requests"), read_table(spark, root, "actors"),
                       "actor_id")
