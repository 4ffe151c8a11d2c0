"""Family-register queries: two-hop fan-out, set difference and intersection, edge integrity.

The register (``people``) and the edge table (``parent_child``) may both hold
repeated rows; set semantics are applied with ``distinct`` before joining.
A few parents have very many children, so child counts are aggregated per
parent before the second hop is joined, which keeps every join one row per
key on its build side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import written
from orchard.sources.tables import read_table


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people")


def _edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "parent_child").select("p1", "p2").distinct()


def living_names(people: DataFrame) -> DataFrame:
    return people.where(F.col("living")).select("name").distinct()


def names_with_sex(people: DataFrame, sex: str) -> DataFrame:
    return people.where(F.col("sex") == sex).select("name").distinct()


def grandparent_max_fanout(spark: SparkSession, root: str) -> DataFrame:
    """For each living person, the most children that any one of their children has."""
    edges = _edges(spark, root)
    fanout = edges.groupBy(F.col("p1").alias("child")).agg(F.count(F.lit(1)).alias("y"))
    hop = edges.join(fanout, edges["p2"] == fanout["child"], "inner").select("p1", "y")
    living = living_names(_people(spark, root))
    return (
        hop.join(living, hop["p1"] == living["name"], "left_semi")
        .groupBy("p1")
        .agg(F.max("y").cast("bigint").alias("z"))
    )


def living_males(spark: SparkSession, root: str) -> DataFrame:
    """Names that are both living and male (each on some register row), as a set."""
    people = _people(spark, root)
    return living_names(people).intersect(names_with_sex(people, "M"))


def living_males_without_female_parent(spark: SparkSession, root: str) -> DataFrame:
    """Living males minus the children of any recorded female parent, as a set."""
    people = _people(spark, root)
    males = living_names(people).intersect(names_with_sex(people, "M"))
    females = names_with_sex(people, "F")
    edges = _edges(spark, root)
    children_of_females = edges.join(females, edges["p1"] == females["name"], "left_semi").select(
        F.col("p2").alias("name")
    )
    return males.subtract(children_of_females)


def parent_child_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Edge names (parent or child role) missing from the register, with counts and a near-match flag."""
    people = _people(spark, root).select("name").distinct()
    raw = read_table(spark, root, "parent_child")
    roles = raw.select(F.lit("parent").alias("role"), F.col("p1").alias("name")).unionByName(
        raw.select(F.lit("child").alias("role"), F.col("p2").alias("name"))
    )
    counts = roles.groupBy("role", "name").agg(F.count(F.lit(1)).alias("edges"))
    missing = counts.join(people, "name", "left_anti")
    folded = people.select(F.lower("name").alias("_folded")).distinct()
    return missing.join(
        folded, F.lower(F.trim(missing["name"])) == folded["_folded"], "left"
    ).groupBy("role", "name", "edges").agg(F.max(F.col("_folded").isNotNull()).alias("near_match")).select(
        "role", "name", F.col("edges").cast("bigint").alias("edges"), "near_match"
    )


def descendants(edges: DataFrame) -> DataFrame:
    """(ancestor, name, generation): every name reachable from each parent, with the fewest edges between them.

    Each pass takes one step from the pairs found last and keeps pairs not met before, so it ends on
    cycles too. No name is its own descendant. ``edges`` holds distinct (p1, p2) rows.
    """
    fresh = edges.select(F.col("p1").alias("ancestor"), F.col("p2").alias("name"))
    found = None
    generation = 1
    while True:
        fresh = written(fresh.where("ancestor <> name").withColumn("generation", F.lit(generation)))
        if found is not None and fresh.isEmpty():
            return found
        found = fresh if found is None else found.unionByName(fresh)
        step = fresh.join(edges, fresh["name"] == edges["p1"]).select("ancestor", F.col("p2").alias("name")).distinct()
        fresh = step.join(found, ["ancestor", "name"], "left_anti")
        generation += 1


def family_descendants(spark: SparkSession, root: str) -> DataFrame:
    """Every registered person's number of descendants, how many of them live, and how far down they reach."""
    people = _people(spark, root).groupBy("name").agg(F.coalesce(F.bool_or("living"), F.lit(False)).alias("living"))
    below = descendants(_edges(spark, root).dropna())
    counts = below.join(people, "name", "left").groupBy(F.col("ancestor").alias("name")).agg(
        F.count("*").alias("descendants"), F.count_if("living").alias("living_descendants"), F.max("generation").alias("generations"))
    return people.select("name").join(counts, "name", "left").fillna(0)


FAMILY_DESCENDANTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT p1, p2 FROM parent_child),
walk(x, y, g) AS (
  SELECT p1, p2, 1 FROM e WHERE p1 <> p2
  UNION
  SELECT x, p2, g + 1 FROM walk JOIN e ON y = p1 WHERE x <> p2 AND g < 100
),
d AS (SELECT x, y, min(g) AS g FROM walk GROUP BY x, y),
p AS (SELECT name, coalesce(bool_or(living), false) AS living FROM people GROUP BY name)
SELECT p.name, count(d.y) AS descendants, count(d.y) FILTER (WHERE q.living) AS living_descendants,
       CAST(coalesce(max(d.g), 0) AS INTEGER) AS generations
FROM p LEFT JOIN d ON d.x = p.name LEFT JOIN p q ON q.name = d.y GROUP BY p.name
"""

GRANDPARENT_MAX_FANOUT_SQL = """
WITH e AS (SELECT DISTINCT p1, p2 FROM parent_child),
living AS (SELECT DISTINCT name FROM people WHERE living),
y AS (SELECT e1.p1, e1.p2, count(DISTINCT e2.p2) AS y FROM e e1 JOIN e e2 ON e1.p2 = e2.p1 GROUP BY e1.p1, e1.p2)
SELECT p1, CAST(max(y) AS BIGINT) AS z FROM y WHERE p1 IN (SELECT name FROM living) GROUP BY p1
"""

LIVING_MALES_SQL = """
SELECT name FROM people WHERE living
INTERSECT
SELECT name FROM people WHERE sex = 'M'
"""

LIVING_MALES_WITHOUT_FEMALE_PARENT_SQL = """
(SELECT name FROM people WHERE living INTERSECT SELECT name FROM people WHERE sex = 'M')
EXCEPT
SELECT p2 AS name FROM parent_child WHERE p1 IN (SELECT name FROM people WHERE sex = 'F')
"""

PARENT_CHILD_INTEGRITY_SQL = """
WITH roles AS (
  SELECT 'parent' AS role, p1 AS name FROM parent_child
  UNION ALL SELECT 'child' AS role, p2 AS name FROM parent_child
),
c AS (SELECT role, name, count(*) AS edges FROM roles GROUP BY role, name)
SELECT role, name, CAST(edges AS BIGINT) AS edges,
       EXISTS (SELECT 1 FROM people p WHERE lower(p.name) = lower(trim(c.name))) AS near_match
FROM c WHERE name NOT IN (SELECT name FROM people)
"""
