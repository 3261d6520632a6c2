"""Mixing sources to target weights by hierarchical budgets.

A token budget flows down a tree such as domain, language, source. At each node
the children share it by weight; a child that cannot use its share, even by
repeating its documents, leaves the rest to its siblings, and only what all of
them cannot use goes back up to the node's own siblings. Each leaf then takes a
prefix of its documents in a seeded order, epoch after epoch, until its budget
is met.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.columns import WORD, read_docs, text_of
from larder.sources.sinks import materialize

#: A leaf's order is cut into up to 2 ** ORDER_BITS slices, so that no task sorts a whole leaf.
ORDER_BITS = 12


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def _same(left: str, right: str, columns: list[str]) -> Column:
    return reduce(Column.__and__, (F.col(f"{left}.`{c}`").eqNullSafe(F.col(f"{right}.`{c}`")) for c in columns))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float,
                 max_epochs: float) -> DataFrame:
    """Adds ``budget`` to a table of the tree's leaves with their ``tokens``.

    ``weights`` maps a path from the top, such as ``("web", "en")``, to the
    weight among its siblings; a path that is not listed weighs 1. A node
    of weight 0 gets nothing. The sum is ``budget``, or all that the leaves can
    give within ``max_epochs`` repetitions if that is less.
    """
    def weight(depth: int) -> Column:
        known = [F.when(reduce(Column.__and__, (F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(levels, path))), F.lit(float(w)))
                 for path, w in weights.items() if len(path) == depth]
        return F.coalesce(*known, F.lit(1.0))

    tables = [leaves.select(*levels, (F.col("tokens") * float(max_epochs)).alias("room"), weight(len(levels)).alias("weight"))]
    for depth in range(len(levels) - 1, 0, -1):
        useful = F.sum(F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0)).alias("room")
        tables.insert(0, tables[0].groupBy(*levels[:depth]).agg(useful).withColumn("weight", weight(depth)))
    given = None
    for depth, nodes in enumerate(tables, 1):
        nodes = nodes.where("weight > 0 and room > 0")
        if given is None:
            nodes = nodes.withColumn("parent", F.lit(float(budget)))
        else:
            nodes = nodes.alias("n").join(given.alias("p"), _same("n", "p", levels[:depth - 1])).select("n.*", F.col("p.budget").alias("parent"))
        siblings = Window.partitionBy(*levels[:depth - 1] or [F.lit(0)])
        fullest = siblings.orderBy(F.col("room") / F.col("weight"), *levels[:depth])
        before = F.sum("room").over(fullest.rowsBetween(Window.unboundedPreceding, -1))
        rest = F.sum("weight").over(fullest.rowsBetween(0, Window.unboundedFollowing))
        # What a unit of weight gets once all children before this one are full; the true level is the highest of these.
        nodes = nodes.withColumn("level", (F.col("parent") - F.coalesce(before, F.lit(0.0))) / rest)
        given = nodes.withColumn("level", F.max("level").over(siblings)).select(
            *levels[:depth], F.least("room", F.col("weight") * F.col("level")).alias("budget"))
    return leaves.alias("l").join(given.alias("g"), _same("l", "g", levels), "left").select(
        "l.*", F.coalesce("g.budget", F.lit(0.0)).alias("budget"))


def _position(doc_id: Column, seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("long"), doc_id)


def mix(docs: DataFrame, levels: list[str], weights: dict[tuple, float], doc_id: str = "doc_id", text: str = "text",
        share: float = 1.0, max_epochs: float = 4.0, seed: int = 42) -> DataFrame:
    """Documents chosen to meet the weights, with an ``epoch`` column counted from 0 (one of that name is replaced).

    The budget is ``share`` times the words of all documents. A leaf's last
    epoch ends with the document that reaches its budget; rows that repeat an
    id stand at the same place of the order and go together. Texts without
    words cost nothing and are in each whole epoch. NULL levels form leaves of
    their own. All columns pass through.
    """
    light = materialize(docs.select(*(F.col(c) for c in levels), F.col(doc_id).alias("_id"), word_count(text_of(text)).alias("_words")))
    leaves = materialize(light.groupBy(*levels).agg(F.sum("_words").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, levels, weights, share * total, max_epochs)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1)).cast("long")
    plans = materialize(budgets.withColumn("whole", whole).withColumn(
        "rest", F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))))

    placed = light.alias("d").join(plans.where("rest > 0.5").alias("p"), _same("d", "p", levels)).select(
        "p.*", "_words", _position(F.col("_id"), seed, F.col("whole")).alias("at"))
    slices = placed.groupBy(*plans.columns, F.shiftright("at", 64 - ORDER_BITS).alias("slice")).agg(F.sum("_words").alias("words"))
    before = F.sum("words").over(Window.partitionBy(*levels).orderBy("slice")) - F.col("words")
    last = slices.withColumn("before", before).where("before < rest and before + words >= rest")
    inside = placed.withColumn("slice", F.shiftright("at", 64 - ORDER_BITS)).alias("d").join(
        last.alias("s"), _same("d", "s", [*levels, "slice"])).select("d.*", "s.before")
    reached = F.col("before") + F.sum("_words").over(Window.partitionBy(*levels).orderBy("at")) - F.col("_words")
    ends = inside.withColumn("reached", reached).where("reached < rest").groupBy(*levels).agg(F.max("at").alias("end"))

    plans = materialize(plans.alias("p").join(ends.alias("e"), _same("p", "e", levels), "left").select("p.*", "e.end"))
    partial = (_position(F.col(f"d.`{doc_id}`"), seed, F.col("p.whole")) <= F.col("p.end")).cast("long")
    epochs = (F.col("p.whole") + F.coalesce(partial, F.lit(0))).alias("_epochs")
    kept = [f"d.`{c}`" for c in docs.columns if c != "epoch"]
    chosen = docs.alias("d").join(plans.alias("p"), _same("d", "p", levels)).select(*kept, epochs).where("_epochs > 0")
    return chosen.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_epochs").cast("int") - 1))).drop("_epochs")


#: Where the sources of the documents table come from; others count as "other".
DOMAINS = {"web": range(0, 8), "reference": range(8, 14), "forum": range(14, 20)}
#: Weights of the training mix; languages and sources that are not listed weigh the same as each other.
WEIGHTS = {("web",): 0.5, ("reference",): 0.3, ("forum",): 0.15, ("other",): 0.05,
           **{(domain, "en"): 3.0 for domain in (*DOMAINS, "other")}}


def source_domain(source: Column) -> Column:
    named = [F.when(source.isin([f"src{i}" for i in numbers]), domain) for domain, numbers in DOMAINS.items()]
    return F.coalesce(*named, F.lit("other"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The training mix of a documents table; the ``domain`` and ``epoch`` of each chosen row are added."""
    return mix(docs.withColumn("domain", source_domain(F.col("source"))), ["domain", "lang", "source"], WEIGHTS)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the training mix takes, and in which epochs."""
    return mix_documents(read_docs(spark, data_dir, "doc_id", "text", "lang", "source")).drop("text")
