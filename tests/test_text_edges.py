"""Text edge cases that must not depend on session settings."""

from orbitflow.functions.instants import parse_instant
from orbitflow.plans.landed_reports import page_health

from landed import landed


def test_a_final_newline_is_no_part_of_an_instant(spark):
    rows = spark.createDataFrame([("2020-01-01T00:00:00Z",), ("2020-01-01T00:00:00Z\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_instant("t")).collect()] == [False, True]


def test_a_page_without_docs_has_no_entries(spark):
    page = landed(spark, [[[]]]).limit(1)
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for value in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", value)
            found = page_health(page.selectExpr("* except (body)", "'{\"hasNextPage\": false}' body")).first()
            assert (found.has_docs, found.entries, found.non_objects) == (False, 0, 0)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
