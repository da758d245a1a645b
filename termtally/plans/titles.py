"""Course titles that may be misspelt copies of each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termtally.functions.text import compacted
from termtally.plans import duckdb_rules as q
from termtally.sources import tables


def _deletion_keys(title: Column, place: Column | None = None) -> Column:
    """A hash of each text that deleting one character of ``title`` leaves,
    with the deleted place or, without ``place``, with 0."""
    def key(i: Column) -> Column:
        rest = F.concat(title.substr(F.lit(1), i - 1), title.substr(i + 1, F.length(title)))
        return F.xxhash64(rest, i if place is None else place)
    return F.transform(F.sequence(F.lit(1), F.length(title)), key)


def one_edit_apart(titles: DataFrame, title: str = "course", count: str = "sections") -> DataFrame:
    """Pairs of distinct, non-empty titles that one inserted, deleted or
    replaced character turns into each other; the smaller one comes first.

    Two titles of one length are a pair if they are equal without the character at
    one place, and a longer one if it is the shorter one without some
    character.  So titles meet in an equality join on such rests, and hardly any other
    pair is made; the distance itself is checked for each.
    """
    t, whole = F.col(title), F.lit(0)
    keyed = titles.select(t.alias("a"), F.col(count).alias("n_a"), F.explode(F.array_distinct(
        F.concat(_deletion_keys(t), _deletion_keys(t, whole)))).alias("key"))
    others = titles.select(t.alias("b"), F.col(count).alias("n_b"), F.explode(
        F.concat(_deletion_keys(t), F.array(F.xxhash64(t, whole)))).alias("key"))
    a, b = F.col("a"), F.col("b")
    longer = F.length(a) > F.length(b)
    pairs = (keyed.join(others, "key")
             .where((longer | ((F.length(a) == F.length(b)) & (a < b))) & (F.levenshtein(a, b, 1) == 1)))
    first, second = F.struct(a.alias("title"), F.col("n_a").alias("n")), F.struct(b.alias("title"), F.col("n_b").alias("n"))
    return (pairs.select(F.least(first, second).alias("x"), F.greatest(first, second).alias("y"))
            .select(F.col("x.title").alias(f"{title}_a"), F.col("y.title").alias(f"{title}_b"),
                    F.col("x.n").alias(f"{count}_a"), F.col("y.n").alias(f"{count}_b")))


def course_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of course titles one edit apart in the class and desk schedules,
    with the number of rows of each."""
    rows = (tables.class_sections(spark, data_dir).select("course")
            .unionByName(tables.desk_sections(spark, data_dir).select("course")))
    titles = (rows.select(compacted("course").alias("course")).where(F.col("course") != "")
              .groupBy("course").agg(F.count(F.lit(1)).alias("sections")))
    return one_edit_apart(titles)


COURSE_TITLE_VARIANTS_SQL = (
    "WITH t AS (SELECT course, count(*) AS n FROM ("
    f"SELECT {q.compact('course')} AS course FROM (SELECT course FROM class_sections "
    "UNION ALL SELECT course FROM desk_sections)) WHERE course <> '' GROUP BY course), "
    "rests AS (SELECT course, n, i, left(course, i - 1) || substr(course, i + 1) AS rest "
    "FROM (SELECT *, unnest(range(1, length(course) + 1)) AS i FROM t)) "
    "SELECT a.course AS course_a, b.course AS course_b, a.n AS sections_a, b.n AS sections_b "
    "FROM rests a JOIN rests b ON a.rest = b.rest AND a.i = b.i AND a.course < b.course "
    "UNION SELECT least(a.course, b.course), greatest(a.course, b.course), "
    "if(a.course < b.course, a.n, b.n), if(a.course < b.course, b.n, a.n) "
    "FROM rests a JOIN t b ON a.rest = b.course")
