"""Products ranked by how central they are in the network of related products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.session import written
from orchard.sources.tables import read_table

#: Share of a product's score that it passes on to the products it lists.
DAMPING = 0.85
#: Passes end when no score moves by more than this share of itself.
TOLERANCE = 1e-5


def rank_nodes(nodes: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(id, score, links_in, links_out) of every node; the scores sum to 1.

    ``nodes`` holds distinct ``id`` and ``links`` distinct (source, target) pairs of two different ids;
    links from or to ids that are not among the nodes do not count.
    A node without outgoing links spreads its score evenly over all nodes. Shares are summed before
    they are shuffled, so a node that very many others link to takes no more than one row from each task.
    Every pass moves all links, so nodes are numbered first and links hold two numbers instead of ids.
    """
    numbered = written(nodes.select("id", F.monotonically_increasing_id().alias("node")))
    number = lambda end: numbered.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node"))
    links = written(links.join(number("source"), "source").join(number("target"), "target").select(F.col("source_node").alias("source"), F.col("target_node").alias("target")))
    n_out = links.groupBy(F.col("source").alias("node")).agg(F.count("*").alias("links_out"))
    n_in = links.groupBy(F.col("target").alias("node")).agg(F.count("*").alias("links_in"))
    ranks = written(numbered.select("node").join(n_out, "node", "left").fillna(0).withColumns({"score": F.lit(1.0), "moved": F.lit(1.0)}))
    n = ranks.count()
    scale = 1.0 / max(n, 1)
    while True:
        total, moved = ranks.agg(F.sum(F.when(F.col("links_out") == 0, F.col("score"))), F.max("moved")).first()
        if moved is None or moved <= tolerance:
            found = numbered.join(ranks, "node").join(n_in, "node", "left").fillna(0, ["links_in"])
            return found.select("id", (F.col("score") * scale).alias("score"), "links_in", "links_out")
        base = 1 - damping + damping * (total or 0.0) * scale
        shares = ranks.select(F.col("node").alias("source"), F.try_divide("score", "links_out").alias("share"))
        inflow = links.join(shares, "source").groupBy(F.col("target").alias("node")).agg(F.sum("share").alias("inflow"))
        score = F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))
        ranks = written(ranks.join(inflow, "node", "left").select("node", "links_out", score.alias("score"), F.abs(score / F.col("score") - 1).alias("moved")))


def product_relation_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every product's centrality among related products, with its linked products in each direction."""
    products = read_table(spark, root, "products").select("asin", "related").dropDuplicates(["asin"])
    ids = products.select(F.col("asin").alias("id"))
    named = products.select(F.col("asin").alias("source"), F.explode(F.array_distinct(F.flatten(F.filter(F.map_values("related"), lambda x: x.isNotNull())))).alias("target"))
    return rank_nodes(ids, named.where("source <> target")).withColumnRenamed("id", "asin").select("asin", "score", "links_in", "links_out")
