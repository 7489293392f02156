"""Judging raw requests of the three ingest routes.

Every route reads a log of ``(request_id, received_at, payload)``.  A
request_id delivered twice is one request (redeliveries are exact copies),
so the parsed rows are de-duplicated by request_id.  Each judge returns one row
per request with ``outcome`` -- the first rule it breaks, or ``accepted`` --
and the values that would be stored.  Judges build DataFrame plans (the
link judge writes its parsed rows once, as they are read several times);
the ingest jobs add ids and write to targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.coerce import fit_varchar, parse_iso_date, varchar_overflow
from marquee.functions.requests import (
    KEYS_COL, VARIANT_COL, JsonField, body_status, first_missing, with_fields, with_parsed_body,
)
from marquee.operators.constraints import check_violation, first_of_key, flag_missing_parent
from marquee.session import materialize, release

ACCEPTED = "accepted"

FILM_FIELDS = ["title", "release_date", "price", "rating", "user_rating"]
ACTOR_FIELDS = ["actor_name"]
LINK_FIELDS = ["film_id", "actor_id"]

TITLE_LIMIT = 255
RATING_LIMIT = 10
ACTOR_NAME_LIMIT = 255


def _first(*rules: tuple[Column, str]) -> Column:
    """The label of the first rule whose condition holds, else 'accepted'."""
    expr = None
    for cond, label in rules:
        lab = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    return expr.otherwise(F.lit(ACCEPTED))


def _cleanup(df: DataFrame) -> DataFrame:
    return df.drop(VARIANT_COL, KEYS_COL)


def _unseen(parsed: DataFrame, seen: DataFrame | None) -> DataFrame:
    """Drop requests judged before.  Applied to the narrow parsed rows, so
    raw bodies are never shuffled for it."""
    if seen is None:
        return parsed
    return parsed.join(seen.select("request_id"), "request_id", "left_anti")


# -- films ---------------------------------------------------------------

def film_fields(requests: DataFrame) -> DataFrame:
    """Parsed, coerced film fields, one row per request_id.

    Bodies are parsed before the de-duplication, so the shuffle moves the
    narrow parsed fields rather than raw bodies.
    """
    p = with_fields(with_parsed_body(requests), FILM_FIELDS)
    title, date, price, rating, score = (JsonField(k) for k in FILM_FIELDS)
    return p.select(
        "request_id", "received_at",
        body_status().alias("status"),
        first_missing(FILM_FIELDS).alias("missing"),
        title.present.alias("_title_present"),
        title.is_null.alias("title_is_null"),
        title.text.alias("title_text"),
        date.string_value.alias("raw_date"),
        parse_iso_date(date.string_value).alias("release_date"),
        price.text.alias("price_text"),
        price.decimal(5, 2).alias("price"),
        (price.present & ~price.is_null).alias("_price_sent"),
        rating.text.alias("rating_text"),
        score.text.alias("user_rating_text"),
        score.decimal(2, 1).alias("user_rating"),
        (score.present & ~score.is_null).alias("_score_sent"),
    ).dropDuplicates(["request_id"])


def judge_films(requests: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Outcome and stored values of each add-film request.

    Rules, first failure wins: malformed_json, empty_body, missing_field
    (title, release_date, price, rating, user_rating), bad_date, then per
    column in order title, price, rating, user_rating: too_long or
    bad_number; then not_null (title) and check (score within 1-5).
    """
    f = _unseen(film_fields(requests), seen)
    ok = F.col("status") == F.lit("ok")
    outcome = (F.when(~ok, F.col("status"))
                .otherwise(_first(
                    (F.col("missing").isNotNull(), "missing_field"),
                    (F.col("release_date").isNull(), "bad_date"),
                    (F.coalesce(varchar_overflow("title_text", TITLE_LIMIT), F.lit(False)), "too_long"),
                    (F.col("_price_sent") & F.col("price").isNull(), "bad_number"),
                    (F.coalesce(varchar_overflow("rating_text", RATING_LIMIT), F.lit(False)), "too_long"),
                    (F.col("_score_sent") & F.col("user_rating").isNull(), "bad_number"),
                    (F.col("title_is_null"), "not_null"),
                    (check_violation("user_rating", 1, 5), "check"),
                )))
    accepted = outcome == F.lit(ACCEPTED)
    keep = lambda c: F.when(accepted, c)
    return f.select(
        "request_id", "received_at", outcome.alias("outcome"),
        keep(fit_varchar("title_text", TITLE_LIMIT)).alias("title"),
        keep(F.col("release_date")).alias("release_date"),
        keep(F.col("price")).alias("price"),
        keep(fit_varchar("rating_text", RATING_LIMIT)).alias("rating"),
        keep(F.col("user_rating")).alias("user_rating"),
    )


# -- actors --------------------------------------------------------------

def judge_actors(requests: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Outcome and stored name of each add-actor request: malformed_json,
    empty_body, missing_field, too_long, not_null, else accepted.  A number
    or boolean name is stored as its JSON text; blank names are accepted."""
    p = with_fields(with_parsed_body(requests), ACTOR_FIELDS)
    name = JsonField("actor_name")
    text = name.text
    ok = body_status() == F.lit("ok")
    outcome = (F.when(~ok, body_status())
                .otherwise(_first(
                    (~name.present, "missing_field"),
                    (F.coalesce(varchar_overflow(text, ACTOR_NAME_LIMIT), F.lit(False)), "too_long"),
                    (name.is_null, "not_null"),
                )))
    out = p.select("request_id", "received_at", outcome.alias("outcome"),
                   fit_varchar(text, ACTOR_NAME_LIMIT).alias("_name")).dropDuplicates(["request_id"])
    out = _unseen(out, seen)
    return out.select("request_id", "received_at", "outcome",
                      F.when(F.col("outcome") == ACCEPTED, F.col("_name")).alias("actor_name"))


# -- links ---------------------------------------------------------------

def link_fields(requests: DataFrame) -> DataFrame:
    p = with_fields(with_parsed_body(requests), LINK_FIELDS)
    film, actor = JsonField("film_id"), JsonField("actor_id")
    bad = lambda fld: fld.present & ~fld.is_null & fld.whole_number.isNull()
    return _cleanup(p.select(
        "request_id", "received_at", VARIANT_COL, KEYS_COL,
        body_status().alias("status"),
        first_missing(LINK_FIELDS).alias("missing"),
        (bad(film) | bad(actor)).alias("_bad_number"),
        (film.is_null | actor.is_null).alias("_null_id"),
        film.whole_number.alias("film_id"),
        actor.whole_number.alias("actor_id"),
    )).dropDuplicates(["request_id"])


def link_verdicts(requests: DataFrame, films: DataFrame, actors: DataFrame,
                  film_actors: DataFrame,
                  seen: DataFrame | None = None) -> DataFrame:
    """Outcome of each add-link request, judged as if sent one at a time in
    request_id order: malformed_json, empty_body, missing_field, bad_number,
    not_null, foreign_key, primary_key, else accepted.

    A request failing the foreign key never holds its pair, and all requests
    naming one pair share the foreign-key verdict, so the earliest request
    of a pair that passes every earlier rule is the one that may be
    accepted; later ones, or any when the pair is stored, are primary_key.
    """
    f = _unseen(link_fields(requests), seen)
    pre = (F.when(F.col("status") != F.lit("ok"), F.col("status"))
            .when(F.col("missing").isNotNull(), F.lit("missing_field"))
            .when(F.col("_bad_number"), F.lit("bad_number"))
            .when(F.col("_null_id"), F.lit("not_null")))
    # Parse once: the key checks below read the narrow parsed rows several
    # times, so they are written out once rather than re-parsed.
    staged = materialize(f.select("request_id", "received_at", pre.alias("_pre"),
                                  "film_id", "actor_id"), "links-parsed")
    checked = flag_missing_parent(staged, "film_id", films, "film_id", "_no_film")
    checked = flag_missing_parent(checked, "actor_id", actors, "actor_id", "_no_actor")
    checked = materialize(checked, "links-checked")
    release(staged)  # the checked copy carries everything still needed
    fk_failed = F.col("_no_film") | F.col("_no_actor")
    candidates = checked.where(F.col("_pre").isNull() & ~fk_failed)
    winners = first_of_key(candidates, ["film_id", "actor_id"], "request_id", film_actors)
    judged = checked.join(winners, "request_id", "left")
    outcome = (F.when(F.col("_pre").isNotNull(), F.col("_pre"))
                .when(fk_failed, F.lit("foreign_key"))
                .when(F.col("_first").isNull() | F.col("_stored"), F.lit("primary_key"))
                .otherwise(F.lit(ACCEPTED)))
    return judged.select("request_id", "received_at", outcome.alias("outcome"), "film_id", "actor_id")


def judge_links(requests: DataFrame, films: DataFrame, actors: DataFrame,
                film_actors: DataFrame,
                seen: DataFrame | None = None) -> DataFrame:
    """:func:`link_verdicts` with the ids of accepted requests only."""
    accepted = F.col("outcome") == F.lit(ACCEPTED)
    return link_verdicts(requests, films, actors, film_actors, seen).withColumns(
        {c: F.when(accepted, F.col(c)) for c in ("film_id", "actor_id")})
