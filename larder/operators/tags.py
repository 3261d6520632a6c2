"""Operators over recipe tag lists and the food-preference survey.

Per-recipe work (trimming, de-duplicating, pairing a recipe's own tags) is done
with array functions inside the row, so it needs no shuffle. Counting across
recipes or customers is always a two-level ``groupBy`` (first by the fine key,
then by the coarse one) instead of a distinct aggregate, so popular tags are
combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.ranking import pivot_ranked


def trimmed_elements(tag_list: Column) -> Column:
    """Non-NULL elements, each trimmed of outer spaces (empty strings kept)."""
    return F.transform(F.filter(tag_list, lambda x: x.isNotNull()), lambda x: F.trim(x))


def tag_set(tag_list: Column) -> Column:
    """Distinct non-NULL trimmed elements with empty values dropped, case-sensitive."""
    return F.array_distinct(F.filter(trimmed_elements(tag_list), lambda x: x != ""))


def recipe_tag_sets(recipe: DataFrame) -> DataFrame:
    """One row per (recipe_id, tag) of each recipe's tag set."""
    return recipe.select("recipe_id", F.explode(tag_set(F.col("tag_list"))).alias("tag"))


def recipe_tag_lists(recipe: DataFrame) -> DataFrame:
    """Merged tag list per exact recipe name, trimmed, ordered by the untrimmed value.

    Repeats are kept; NULL elements, NULL and empty lists contribute nothing,
    and a name with no element is absent. NULL names form one group.
    """
    el = recipe.select("recipe_name", F.explode(F.filter("tag_list", lambda x: x.isNotNull())).alias("raw"))
    grouped = el.groupBy("recipe_name").agg(
        F.array_sort(F.collect_list(F.struct("raw", F.trim("raw").alias("t")))).alias("_s"))
    return grouped.select("recipe_name", F.transform("_s", lambda s: s["t"]).alias("tags"))


def first_recipe_per_tag(recipe: DataFrame) -> DataFrame:
    """Smallest non-NULL recipe name carrying each trimmed tag (a pooled name carries all its tags)."""
    el = recipe.where(F.col("recipe_name").isNotNull()).select(
        "recipe_name", F.explode(trimmed_elements(F.col("tag_list"))).alias("tag"))
    return el.groupBy("tag").agg(F.min("recipe_name").alias("recipe_name"))


def recipe_tag_counts(recipe: DataFrame) -> DataFrame:
    el = recipe.select("recipe_id", F.explode(F.filter(trimmed_elements(F.col("tag_list")),
                                                      lambda x: x != "")).alias("tag"))
    per = el.groupBy("tag", "recipe_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("tag").agg(F.count(F.lit(1)).alias("recipes"), F.sum("n").alias("occurrences"))


def tag_pairs(tags: Column) -> Column:
    """All unordered pairs (a < b) of a sorted, distinct tag array, as structs."""
    s = F.array_sort(tags)
    return F.flatten(F.transform(s, lambda a, i: F.transform(
        F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))


def tag_cooccurrence(recipe: DataFrame) -> DataFrame:
    """Recipes holding both tags of each co-occurring pair; pairs are built inside each recipe."""
    pairs = recipe.select(F.explode(tag_pairs(tag_set(F.col("tag_list")))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("recipes"))


def active_counts(survey: DataFrame, key: str = "customer_id", flag: str = "is_active") -> DataFrame:
    """Rows per key whose flag is true; keys without any vanish."""
    return survey.where(F.col(flag)).groupBy(key).agg(F.count(F.lit(1)).alias("food_pref_count"))


def ranked_preferences(survey_rows: DataFrame, key: str, n: int = 3) -> DataFrame:
    """Spread the first ``n`` tag properties per ``key`` into ``pref_1..pref_n``.

    Rows are ranked by the untrimmed property ascending in code-point order,
    NULLs last, with ``rank`` (ties share a rank and leave gaps, so 1, 1, 3 leaves
    ``pref_2`` NULL). Values are trimmed.
    """
    w = Window.partitionBy(key).orderBy(F.col("tag_property").asc_nulls_last())
    ranked = survey_rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= n)
    return pivot_ranked(ranked, [key], "_rank", {"pref_{i}": F.trim("tag_property")}, n, complete=False)


def survey_with_tags(survey: DataFrame, tags: DataFrame) -> DataFrame:
    return survey.join(tags.select("tag_id", "tag_property"), "tag_id", "left")


def customer_active_tags(customers: DataFrame, survey: DataFrame, tags: DataFrame) -> DataFrame:
    """Distinct (customer_id, tag) of active survey rows of known customers with a non-empty tag."""
    t = tags.select("tag_id", F.trim("tag_property").alias("tag")).where(F.col("tag") != "")
    rows = (survey.where(F.col("is_active")).select("customer_id", "tag_id")
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(t, "tag_id"))
    return rows.select("customer_id", "tag").distinct()


def tag_popularity(tags: DataFrame, survey: DataFrame) -> DataFrame:
    per = survey.groupBy("tag_id", "customer_id").agg(
        F.max(F.coalesce(F.col("is_active"), F.lit(False)).cast("int")).alias("_act"))
    counts = per.groupBy("tag_id").agg(F.count(F.lit(1)).alias("all_customers"),
                                        F.sum("_act").alias("active_customers"))
    out = tags.select("tag_id", "tag_property").join(counts, "tag_id", "left")
    return out.select("tag_id", "tag_property",
                      F.coalesce("all_customers", F.lit(0)).cast("long").alias("all_customers"),
                      F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"))


def duplicate_recipe_names(recipe: DataFrame) -> DataFrame:
    named = recipe.where(F.col("recipe_name").isNotNull()).withColumn(
        "name_key", F.lower(F.trim("recipe_name")))
    per = named.groupBy("name_key", "recipe_name").agg(
        F.count(F.lit(1)).alias("n"), F.min("recipe_id").alias("m"))
    out = per.groupBy("name_key").agg(F.sum("n").alias("recipes"), F.count(F.lit(1)).alias("variants"),
                                      F.min("m").alias("first_recipe_id"))
    return out.where(F.col("recipes") >= 2)


def recipe_quality_report(recipe: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per recipe with a missing name, a missing or empty list, or untidy tags."""
    known = tags.select(F.trim("tag_property").alias("tag")).where(F.col("tag").isNotNull()).distinct()
    el = recipe.select("recipe_id", F.explode(trimmed_elements(F.col("tag_list"))).alias("tag"))
    unknown = (el.join(known, "tag", "left_anti").groupBy("recipe_id")
               .agg(F.count(F.lit(1)).cast("int").alias("unknown_tags")))
    lst = F.col("tag_list")
    nonnull = F.filter(lst, lambda x: x.isNotNull())
    flags = recipe.select(
        "recipe_id",
        F.col("recipe_name").isNull().alias("null_name"),
        lst.isNull().alias("null_list"),
        F.coalesce(F.size(lst) == 0, F.lit(False)).alias("empty_list"),
        F.coalesce(F.size(F.filter(lst, lambda x: x.isNull())), F.lit(0)).cast("int").alias("null_elements"),
        F.coalesce(F.size(F.filter(lst, lambda x: x.isNotNull() & (x != F.trim(x)))), F.lit(0)).cast("int")
        .alias("padded_elements"),
        F.coalesce(F.size(nonnull) - F.size(F.array_distinct(F.transform(nonnull, lambda x: F.trim(x)))),
                   F.lit(0)).cast("int").alias("repeated_tags"),
    )
    out = flags.join(unknown, "recipe_id", "left").withColumn(
        "unknown_tags", F.coalesce("unknown_tags", F.lit(0)).cast("int"))
    bad = (F.col("null_name") | F.col("null_list") | F.col("empty_list") | (F.col("null_elements") > 0)
           | (F.col("padded_elements") > 0) | (F.col("repeated_tags") > 0) | (F.col("unknown_tags") > 0))
    return out.where(bad)


def survey_quality_report(survey: DataFrame, customers: DataFrame, tags: DataFrame) -> DataFrame:
    """One-row summary: repeats, unknown keys, NULL flags and conflicting pairs."""
    kt = tags.select("tag_id", F.lit(True).alias("_kt")).distinct()
    kc = customers.select("customer_id", F.lit(True).alias("_kc")).distinct()
    rows = survey.join(kt, "tag_id", "left").join(kc, "customer_id", "left")
    pairs = rows.groupBy("customer_id", "tag_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_kt").isNull(), 1)).alias("ut"),
        F.count(F.when(F.col("_kc").isNull(), 1)).alias("uc"),
        F.count(F.when(F.col("is_active").isNull(), 1)).alias("nf"),
        F.max(F.col("is_active").cast("int")).alias("mx"),
        F.min(F.col("is_active").cast("int")).alias("mn"),
    )
    return pairs.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("ut"), F.lit(0)).cast("long").alias("unknown_tag_rows"),
        F.coalesce(F.sum("uc"), F.lit(0)).cast("long").alias("unknown_customer_rows"),
        F.coalesce(F.sum("nf"), F.lit(0)).cast("long").alias("null_flag_rows"),
        F.count(F.when((F.col("mx") == 1) & (F.col("mn") == 0), 1)).alias("conflicting_pairs"),
    )
