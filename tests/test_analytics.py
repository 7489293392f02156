"""Analytics over the catalogue and the data-quality finders."""

from __future__ import annotations

import math

import pytest

from marquee.plans import analytics as A
from marquee.plans import checks as C
from marquee.sources import tables
from tests.conftest import assert_same_rows, duck

QUERY_SQL = [
    (A.rating_category_query, A.RATING_CATEGORY_SQL),
    (A.average_rating_query, A.AVERAGE_RATING_SQL),
    (A.sum_metrics_query, A.SUM_METRICS_SQL),
    (A.union_shards_query, A.UNION_SHARDS_SQL),
    (A.status_mapping_query, A.STATUS_MAPPING_SQL),
    (A.select_columns_query, A.SELECT_COLUMNS_SQL),
    (tables.source_scan_query, A.SOURCE_SCAN_SQL),
    (A.ratings_by_genre_query, A.RATINGS_BY_GENRE_SQL),
    (A.actor_filmography_query, A.ACTOR_FILMOGRAPHY_SQL),
    (A.release_year_summary_query, A.RELEASE_YEAR_SUMMARY_SQL),
    (A.genre_tag_audit_query, A.GENRE_TAG_AUDIT_SQL),
    (A.duplicate_submissions_query, A.DUPLICATE_SUBMISSIONS_SQL),
    (A.replication_diff_query, A.REPLICATION_DIFF_SQL),
    (A.actor_name_variants_query, A.ACTOR_NAME_VARIANTS_SQL),
    (A.certificate_audit_query, A.CERTIFICATE_AUDIT_SQL),
    (C.check_not_null_query, C.CHECK_NOT_NULL_SQL),
    (C.check_unique_query, C.CHECK_UNIQUE_SQL),
    (C.check_relationships_query, C.CHECK_RELATIONSHIPS_SQL),
    (C.check_equal_rowcount_query, C.CHECK_EQUAL_ROWCOUNT_SQL),
]


@pytest.mark.parametrize("query,sql", QUERY_SQL, ids=[q.__name__ for q, _ in QUERY_SQL])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(query(spark, root).collect(), duck(root).execute(sql).fetchall())


def test_rating_category_distribution(spark, sf01):
    rows = A.rating_category_distribution_query(spark, sf01).collect()
    assert [r.rating_category for r in rows] == ["Excellent", "Good", "Average", "Poor"]
    expected = duck(sf01).execute(A.RATING_CATEGORY_DISTRIBUTION_SQL).fetchall()
    assert_same_rows(rows, expected, ordered=True)
    assert math.isclose(sum(r.share for r in rows), 1.0)


def test_distribution_keeps_empty_buckets(spark):
    films = spark.createDataFrame([(1, None), (2, None)], "film_id bigint, user_rating decimal(2,1)")
    rows = A.rating_category_distribution(films).collect()
    assert [(r.rating_category, r.films) for r in rows] == [
        ("Excellent", 0), ("Good", 0), ("Average", 0), ("Poor", 2)]


def test_approx_distinct_titles_within_five_percent(spark, sf01):
    est = A.approx_distinct_titles_query(spark, sf01).first().distinct_titles
    exact = duck(sf01).execute("SELECT count(DISTINCT title) FROM films").fetchone()[0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_quantiles_rank_bounds(spark, odd):
    rows = A.approx_rating_quantiles_query(spark, odd).collect()
    con = duck(odd)
    groups = {}
    for rating, score in con.execute("SELECT rating, user_rating FROM films WHERE user_rating IS NOT NULL").fetchall():
        groups.setdefault(rating, []).append(score)
    assert {r.rating for r in rows} == set(groups)
    for r in rows:
        scores = sorted(groups[r.rating])
        n = len(scores)
        assert r.rated == n
        slack = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == value]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_unique_and_rowcount_catch_duplicates(spark, sf01):
    from marquee.operators import quality as Q
    films = tables.read_table(spark, sf01, "films")
    doubled = films.unionByName(films.where("film_id % 50 = 0"))
    extra = films.where("film_id % 50 = 0").count()
    assert Q.find_unique(doubled, "film_id").count() == extra
    row = Q.equal_rowcount(doubled, films).first()
    assert row.difference == extra and row.passed is False
    assert Q.find_unique(spark.createDataFrame([(None,), (None,)], "v string"), "v").count() == 0


def test_genre_normalization_strips_any_white_space(spark):
    tags = spark.createDataFrame([(1, 1, "Drama"), (2, 1, "\tdrama "), (3, None, " DRAMA\n"), (4, 9, "Noir")],
                                 "category_id bigint, film_id bigint, category_name string")
    films = spark.createDataFrame([(1,)], "film_id bigint")
    rows = {r.genre: r for r in A.genre_tag_audit(tags, films).collect()}
    assert set(rows) == {"drama", "noir"}
    d = rows["drama"]
    assert (d.tags, d.null_film, d.dangling, d.repeated, d.variants) == (3, 1, 0, 1, 3)
    assert (rows["noir"].dangling, rows["noir"].repeated) == (1, 0)
