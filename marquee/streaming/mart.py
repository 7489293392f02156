"""The stored film_ratings mart, kept up to date film by film.

Jobs that change films, links or actors first note in which table, and under
which load, the ids of the changed films will be.  A refresh reads the ids of
all noted loads and only those films; a note is settled once the mart has
them, so a refresh that failed or was missed is caught up by the next.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans import models
from marquee.schema import FILM_COLUMNS
from marquee.session import materialize, release
from marquee.sources.destination import Destination

MART = "film_ratings_mart"
# Film ids stored together; a changed film has so many rewritten at most.
MART_RANGE = 100_000
_DUE = "mart-due"
# Ranges of ids that a filter names one by one.
_NAMED_RANGES = 64


def note_changes(dest: Destination, table: str, load_id: str) -> None:
    """Announce that ``table`` will have changed films (``film_id``) under ``load_id``."""
    # A load that is repeated is announced again, under another name.
    dest.write_note(_DUE, f"{uuid.uuid4().hex} {table} {load_id}", "")


def _due(dest: Destination) -> list[str]:
    return sorted(set(dest.note_names(_DUE)).difference(dest.note_names(f"{_DUE}-settled")))


def refresh_is_due(dest: Destination, mart: str = MART) -> bool:
    """Whether the mart is missing or lacks noted changes."""
    return not dest.exists(mart) or bool(_due(dest))


def read_mart(dest: Destination, mart: str = MART) -> DataFrame:
    """The mart's rows, in no order."""
    return dest.table(mart).where("digest is not null").drop("digest", "id_range")


def _changed_films(dest: Destination, due: list[str]) -> DataFrame:
    loads: dict[str, list[str]] = {}
    for note in due:
        _, table, load_id = note.split(" ", 2)
        loads.setdefault(table, []).append(load_id)
    return reduce(DataFrame.unionByName, [
        dest.table(table).where(F.col("load_id").isin(ids) & F.col("film_id").isNotNull()).select("film_id")
        for table, ids in loads.items()]).distinct()


def _in_ranges(ranges: list[int]) -> Column:
    """A filter on film_id that scans can use to skip files and row groups."""
    if len(ranges) > _NAMED_RANGES:
        ranges = [range(ranges[0], ranges[-1] + 1)]
    else:
        ranges = [range(r, r + 1) for r in ranges]
    spans = [F.col("film_id").between(r.start * MART_RANGE, r.stop * MART_RANGE - 1) for r in ranges]
    return reduce(lambda a, b: a | b, spans, F.lit(False))


def _cast_digest() -> Column:
    return F.sum(F.xxhash64("actor_id", "actor_name").cast("decimal(38,0)")).alias("_cast")


def _digest() -> Column:
    return F.xxhash64(*FILM_COLUMNS, "_cast").alias("digest")


def _mart_rows(films: DataFrame, links: DataFrame, actors: DataFrame) -> DataFrame:
    """The film_ratings rows with their digests; links meet the actors' names once for both."""
    rows = models.film_ratings(films.where("film_id is not null"), links, actors, _cast_digest())
    return rows.withColumn("digest", _digest()).drop("_cast")


def _unlike(digests: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``digests`` that the mart lacks or has otherwise, and the ids of deleted films."""
    known = known.select("film_id", F.col("digest").alias("_known"), F.lit(True).alias("_stored"))
    return (digests.join(known, "film_id", "full_outer").where(~F.col("digest").eqNullSafe(F.col("_known")))
            .withColumn("_stored", F.coalesce("_stored", F.lit(False))).drop("_known"))


def refresh_mart(dest: Destination, mart: str = MART) -> None:
    """Bring the stored film_ratings rows up to date.

    A new mart is written in one pass.  With noted changes, only the films they
    name are read, with their links.  With none, all films are compared.  Each
    stored row keeps a digest of its film and cast, so unchanged films are told
    apart without building any cast list.  New films are appended.  Changed ones are
    rewritten together with the range of film ids they are stored in.  A
    deleted film leaves a row without a digest, which :func:`read_mart` omits.
    """
    films, links, actors = dest.table("films"), dest.table("film_actors"), dest.table("actors")
    due, id_range = _due(dest), F.floor(F.col("film_id") / MART_RANGE).alias("id_range")
    if not dest.exists(mart):
        rows = _mart_rows(films, links, actors).select("*", id_range)
        dest.create(mart, rows.schema, partition_by=("id_range",))
        # Compared with the empty mart, as rows that are joined needn't be sorted first.
        dest.insert(_unlike(rows, dest.table(mart)).drop("_stored"), mart)
    else:
        if due:
            named = _changed_films(dest, due)
        else:
            casts = links.join(actors, "actor_id").groupBy("film_id").agg(_cast_digest())
            named = _unlike(films.join(casts, "film_id", "left").select("film_id", _digest()), dest.table(mart)).select("film_id")
        named = materialize(named, "changed-films")
        ranges = sorted(r[0] for r in named.select(id_range).distinct().collect() if r[0] is not None)
        films, links = (t.where(_in_ranges(ranges)).join(named, "film_id", "left_semi") for t in (films, links))
        known = dest.table(mart).where(F.col("id_range").isin(ranges)).join(named, "film_id", "left_semi")
        stale = materialize(_unlike(_mart_rows(films, links, actors), known).select("*", id_range), "stale-films")
        changed = [r[0] for r in stale.where("_stored").select("id_range").distinct().collect()]
        rows = stale.drop("_stored")
        if changed:
            touched = dest.table(mart).where(F.col("id_range").isin(changed)).join(stale, "film_id", "left_anti")
            # A partition can't be overwritten while it is read.
            kept = materialize(touched, "mart-ranges")
            dest.insert(kept.unionByName(rows.where(F.col("id_range").isin(changed))), mart, overwrite=True)
            release(kept)
        dest.insert(rows.where(~F.col("id_range").isin(changed)), mart)
        release(stale)
        release(named)
    for note in due:
        dest.write_note(f"{_DUE}-settled", note, "")
