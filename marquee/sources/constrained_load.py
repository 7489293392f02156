"""Full copy of the source tables that keeps their declared constraints.

Parquet enforces no lengths, checks or keys, so rows that break one are set
aside with the reason instead of being stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.coerce import fit_varchar, varchar_overflow
from marquee.operators.constraints import check_violation, flag_missing_parent
from marquee.schema import SPECS, TableSpec
from marquee.session import materialize, release
from marquee.sources.destination import Destination
from marquee.sources.replicate import full_refresh_load, read_sources

REJECTED = "load_rejected"
REJECTED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("actor_id", T.LongType()), T.StructField("reason", T.StringType())])


def judge_rows(rows: DataFrame, spec: TableSpec, dest: Destination) -> DataFrame:
    """``rows`` with ``_reason``: the first constraint a row breaks, or null.

    Lengths come first, then the range of audience scores, then foreign keys,
    which are looked up in the parents ``dest`` already holds.
    """
    too_long = reduce(lambda a, b: a | b, [F.coalesce(varchar_overflow(c, n), F.lit(False))
                                           for c, n in spec.max_lengths.items()], F.lit(False))
    bad_score = check_violation("user_rating", 1, 5) if "user_rating" in spec.columns else F.lit(False)
    orphan = F.lit(False)
    for number, key in enumerate(spec.foreign_keys):
        rows = flag_missing_parent(rows, key.column, dest.table(key.parent), key.parent_column, f"_orphan{number}")
        orphan = orphan | F.col(f"_orphan{number}")
    reason = F.when(too_long, "too_long").when(bad_score, "check").when(orphan, "foreign_key")
    return rows.select(*spec.columns, reason.alias("_reason"))


def load_with_constraints(sources: dict[str, DataFrame], dest: Destination) -> DataFrame:
    """Replace every table with the source rows that keep its constraints.

    Parents must come before their children, so that rows naming a rejected
    parent are rejected as well.  Spaces beyond a length limit are cut.
    Returns the stored list of rejected rows: table, the row's first column,
    ``actor_id`` for cast links, and the reason.
    """
    dest.create(REJECTED, REJECTED_SCHEMA, replace=True)
    for name, rows in sources.items():
        spec = SPECS[name]
        judged = materialize(judge_rows(rows, spec, dest), "constrained")
        fitted = [fit_varchar(c, spec.max_lengths[c]).alias(c) if c in spec.max_lengths else F.col(c)
                  for c in spec.columns]
        full_refresh_load(judged.where("_reason is null").select(*fitted), dest, name)
        actor = F.col("actor_id") if name == "film_actors" else F.lit(None).cast("bigint")
        dest.insert(judged.where("_reason is not null").select(
            F.lit(name).alias("table_name"), F.col(spec.columns[0]).alias("id"), actor.alias("actor_id"),
            F.col("_reason").alias("reason")), REJECTED)
        release(judged)
    return dest.table(REJECTED)


def load_with_constraints_query(spark: SparkSession, root: str) -> DataFrame:
    return load_with_constraints(read_sources(spark, root), Destination.fresh(spark, "constrained"))


# Reference SQL (DuckDB dialect) over the source tables.
LOAD_WITH_CONSTRAINTS_SQL = """
WITH f AS (
    SELECT film_id, CASE WHEN length(rtrim(title, ' ')) > 255 OR length(rtrim(rating, ' ')) > 10 THEN 'too_long'
                         WHEN user_rating NOT BETWEEN 1 AND 5 THEN 'check' END AS reason FROM films),
a AS (SELECT actor_id, CASE WHEN length(rtrim(actor_name, ' ')) > 255 THEN 'too_long' END AS reason FROM actors),
stored_films AS (SELECT film_id FROM f WHERE reason IS NULL),
stored_actors AS (SELECT actor_id FROM a WHERE reason IS NULL)
SELECT 'films' AS table_name, film_id AS id, NULL::BIGINT AS actor_id, reason FROM f WHERE reason IS NOT NULL
UNION ALL SELECT 'actors', actor_id, NULL, reason FROM a WHERE reason IS NOT NULL
UNION ALL SELECT 'film_actors', film_id, actor_id, 'foreign_key' FROM film_actors l
WHERE (film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_films s WHERE s.film_id = l.film_id))
   OR (actor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_actors s WHERE s.actor_id = l.actor_id))
UNION ALL SELECT 'film_category', category_id, NULL, reason FROM (
    SELECT category_id, CASE WHEN length(rtrim(category_name, ' ')) > 50 THEN 'too_long'
        WHEN film_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stored_films s WHERE s.film_id = c.film_id)
        THEN 'foreign_key' END AS reason FROM film_category c) WHERE reason IS NOT NULL
UNION ALL SELECT 'users', id, NULL, 'too_long' FROM users
WHERE length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50 OR length(rtrim(email, ' ')) > 100
"""
