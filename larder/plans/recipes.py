"""Jobs over recipes, recipe tags and the food-preference survey.

Tag rules shared by these jobs: a recipe's tag set is its distinct non-NULL
tag elements trimmed of outer spaces, empty values dropped, case-sensitive.
A customer's active tags are the distinct trimmed, non-empty tag properties of
their active survey rows, for customers present in ``customer_data``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators import tags as tg
from larder.operators.bundles import count_supersets, frequent_bundles
from larder.operators.events import parse_events, search_texts
from larder.operators.linkage import link_records, tags_by_words
from larder.operators.matches import best_sharing, count_sharing
from larder.operators.search import word_set
from larder.sources import read_table, read_tables
from larder.sources.sinks import job_dir, materialize, write_and_read


def recipe_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.recipe_tag_lists(read_table(spark, data_dir, "recipe"))


def first_recipe_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.first_recipe_per_tag(read_table(spark, data_dir, "recipe"))


def recipe_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.recipe_tag_counts(read_table(spark, data_dir, "recipe"))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.tag_cooccurrence(read_table(spark, data_dir, "recipe"))


def duplicate_recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.duplicate_recipe_names(read_table(spark, data_dir, "recipe"))


def recipe_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    recipe, tags = read_tables(spark, data_dir, "recipe", "recipe_tags")
    return tg.recipe_quality_report(recipe, tags)


def active_preference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tg.active_counts(read_table(spark, data_dir, "customer_survey"))


def survey_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surveyed customer's first three tag properties (untrimmed order, ties share ranks)."""
    survey, tags = read_tables(spark, data_dir, "customer_survey", "recipe_tags")
    return tg.ranked_preferences(tg.survey_with_tags(survey, tags), "customer_id")


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    tags, survey = read_tables(spark, data_dir, "recipe_tags", "customer_survey")
    return tg.tag_popularity(tags, survey)


def customer_preference_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    customers, survey, tags = read_tables(spark, data_dir, "customer_data", "customer_survey", "recipe_tags")
    active = tg.customer_active_tags(customers, survey, tags)
    prof = active.groupBy("customer_id").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    return prof.select("customer_id", "tags", F.size("tags").alias("n_tags"))


def _tags_and_recipes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Active tags of customers, and tags of recipes."""
    customers, survey, tags, recipe = read_tables(
        spark, data_dir, "customer_data", "customer_survey", "recipe_tags", "recipe")
    return tg.customer_active_tags(customers, survey, tags), tg.recipe_tag_sets(recipe)


def _shared_wishes(active: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each customer's sorted tags, and each distinct list of tags under the smallest id of a customer who has it."""
    customers = materialize(active.groupBy("customer_id").agg(F.array_sort(F.collect_list("tag")).alias("items")))
    return customers, materialize(customers.groupBy("items").agg(F.min("customer_id").alias("key")))


def customer_recipe_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with active tags: distinct tags and recipes carrying at least one of them.

    Customers with the same active tags share one count.
    """
    active, recipes = _tags_and_recipes(spark, data_dir)
    customers, wishes = _shared_wishes(active)
    counts = wishes.join(count_sharing(wishes, recipes.select(F.col("recipe_id").alias("id"), F.col("tag").alias("item"))), "key")
    return customers.join(counts, "items").select(
        "customer_id", F.size("items").cast("long").alias("active_tags"), F.col("found").alias("matching_recipes"))


def customer_top_recipes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per customer, the ``n`` recipes matching most active tags, ties by recipe id.

    Customers with the same active tags share one ranking.
    """
    active, recipes = _tags_and_recipes(spark, data_dir)
    customers, wishes = _shared_wishes(active)
    best = best_sharing(wishes, recipes.select(F.col("recipe_id").alias("id"), F.col("tag").alias("item")), n)
    return customers.join(wishes, "items").join(best, "key").select("customer_id", "rank", F.col("id").alias("recipe_id"), "score")


def preference_bundles(spark: SparkSession, data_dir: str, least_customers: int = 10, least_share: float = 0.005) -> DataFrame:
    """Combinations of two or more tags that many customers hold together, and the recipes that satisfy each.

    A combination is kept when at least ``least_customers`` and ``least_share``
    of all customers with active preferences hold all of its tags.
    """
    active, recipes = _tags_and_recipes(spark, data_dir)
    bundles = frequent_bundles(active.groupBy("customer_id").agg(F.collect_list("tag").alias("tags")), "tags",
                               least_customers, least_share)
    return count_supersets(bundles, "bundle", recipes, "recipe_id", "tag", "recipes").select(
        F.col("bundle").alias("tags"), F.col("baskets").alias("customers"), "recipes")


def search_catalogue_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each search text was asked, and how many recipes hold all its words in their name or tags.

    A text without recipes shows what the catalogue lacks. Texts with the same
    words share one look-up.
    """
    activity, recipe = read_tables(spark, data_dir, "website_activity", "recipe")
    queries = search_texts(parse_events(activity, with_query=True)).groupBy("query").agg(
        F.count_distinct("event_id").alias("searches")).withColumn("words", word_set(F.col("query")))
    queries = materialize(queries)
    words = recipe.select("recipe_id", F.explode(word_set(F.col("recipe_name"), F.col("tag_list"))).alias("word"))
    answers = count_supersets(queries.select("words").distinct(), "words", words, "recipe_id", "word", "recipes")
    return queries.join(answers, "words").select("query", "searches", "recipes")


def import_partner_recipes(spark: SparkSession, data_dir: str, least_similarity: float = 0.75, least_share: float = 0.35) -> DataFrame:
    """Write and return every partner recipe with the catalogue's recipe that it repeats, if any, and with tags.

    Recipes are the same dish when their names share enough words. A recipe
    without tags gets those that tagged partner recipes with the same words in
    their names usually have.
    """
    partner, recipe = read_tables(spark, data_dir, "partner_recipe", "recipe")
    sets = [word_set(F.col("recipe_name")).alias("words"), F.coalesce(F.array_sort(tg.tag_set(F.col("tag_list"))), F.array()).alias("tags")]
    partner = materialize(partner.select("partner_recipe_id", *sets))
    linked = link_records(partner, recipe.select(F.col("recipe_id").alias("id"), *sets), least_similarity)
    untagged = F.size("tags") == 0
    suggestions = tags_by_words(partner.where(~untagged), partner.where(untagged), least_share)
    out = partner.join(linked, ["words", "tags"], "left").join(suggestions, "words", "left").select(
        "partner_recipe_id", F.col("linked_id").alias("recipe_id"), F.col("similarity").alias("name_similarity"), untagged.alias("suggested"),
        F.when(untagged, F.coalesce("suggestion", "tags")).otherwise(F.col("tags")).alias("tags"))
    return write_and_read(out, f"{job_dir(spark, 'import_partner_recipes', data_dir)}/recipes")


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    survey, customers, tags = read_tables(spark, data_dir, "customer_survey", "customer_data", "recipe_tags")
    return tg.survey_quality_report(survey, customers, tags)


def similar_recipes(spark: SparkSession, data_dir: str, threshold: float = 0.8, min_tags: int = 3) -> DataFrame:
    """Recipe pairs whose tag sets (of at least ``min_tags`` tags) have Jaccard >= ``threshold``."""
    from larder.operators.similarity import similar_sets

    recipe = read_table(spark, data_dir, "recipe")
    sets = recipe.select("recipe_id", tg.tag_set(F.col("tag_list")).alias("tags")).where(
        F.size("tags") >= min_tags)
    return similar_sets(sets, "recipe_id", "tags", threshold).select(
        "recipe_id_a", "recipe_id_b", F.col("jaccard").cast("double"))


def tag_clusters(spark: SparkSession, data_dir: str, min_recipes: int = 25) -> DataFrame:
    """Connected components of tags linked by co-occurring in at least ``min_recipes`` recipes."""
    from larder.operators.graph import connected_components

    recipe = read_table(spark, data_dir, "recipe")
    nodes = tg.recipe_tag_sets(recipe).select(F.col("tag").alias("node")).distinct()
    edges = tg.tag_cooccurrence(recipe).where(F.col("recipes") >= min_recipes).select(
        F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("tag"), F.col("component").alias("cluster"),
                                                 "cluster_size")


def shared_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email addresses (trimmed, lower-cased) held by two or more customer ids."""
    customers = read_table(spark, data_dir, "customer_data")
    keyed = customers.select("customer_id", F.lower(F.trim("email")).alias("email_key")).where(
        F.col("email_key").isNotNull() & (F.col("email_key") != ""))
    per = keyed.groupBy("email_key").agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
    per = per.withColumn("customers", F.size("customer_ids").cast("long")).where(F.col("customers") >= 2)
    return per.select("email_key", "customers", "customer_ids")
