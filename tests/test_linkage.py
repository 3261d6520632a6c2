"""Imported partner recipes against all pairs of names, and suggested tags on held-back recipes."""

from collections import Counter

from pyspark.sql import functions as F

from larder.operators.linkage import link_records
from larder.plans.recipes import import_partner_recipes
from larder.sources import SCHEMAS, read_table, read_tables
from tests.test_search import words


def _tags(tag_list):
    return {t.strip(" ") for t in tag_list or [] if t is not None and t.strip(" ")}


def _jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def _same_as_all_pairs(spark, data_dir):
    partner, recipe = read_tables(spark, data_dir, "partner_recipe", "recipe")
    known = [(r.recipe_id, words(r.recipe_name), _tags(r.tag_list)) for r in recipe.collect()]
    got = {r.partner_recipe_id: r for r in import_partner_recipes(spark, data_dir).collect()}
    rows, linked = partner.collect(), 0
    assert len(got) == len(rows)
    for row in rows:
        name, tags, found = words(row.recipe_name), _tags(row.tag_list), got[row.partner_recipe_id]
        similarity, _, best = max(((_jaccard(name, w), _jaccard(tags, t), -i) for i, w, t in known), default=(0, 0, 0))
        assert (found.recipe_id, found.name_similarity) == ((-best, similarity) if similarity >= 0.75 else (None, None))
        assert found.suggested == (not tags) and (not tags or found.tags == sorted(tags))
        linked += similarity >= 0.75
    return linked


def test_links_equal_all_pairs(spark, sf0001):
    _same_as_all_pairs(spark, sf0001)


def test_links_of_made_up_dishes(spark, tmp_path):
    known = [(9, "Red lentil soup", ["b"]), (3, "soup, red LENTIL", ["a"]), (4, "red lentil soup", [" a", "b"]), (5, "red lentil soup deluxe", ["a", "b"]),
             (6, None, ["a"]), (7, "pie", None), (8, "PIE!", [])]
    partner = [(1, "lentil soup red", ["a", "b"]), (2, "lentil soup red", None), (3, "the red lentil soup deluxe", None), (4, "Pie", ["x"]),
               (5, None, ["a"]), (6, "", []), (7, "lentil pie", ["c"]), (8, "red soup of lentil", ["a"])]
    spark.createDataFrame(known, SCHEMAS["recipe"]).write.parquet(f"{tmp_path}/recipe.parquet")
    spark.createDataFrame(partner, SCHEMAS["partner_recipe"]).write.parquet(f"{tmp_path}/partner_recipe.parquet")
    assert _same_as_all_pairs(spark, str(tmp_path)) == 5


def test_links_among_many_records_of_one_name(spark):
    # Made-up records for the test: the lowest and highest ids there are, and ties between them.
    name, low, high = ["bean", "soup"], -2 ** 63, 2 ** 63 - 1
    known = [(high, name, ["a", "b"]), (5, name, ["a", "c"]), (-7, name, ["b", "c"]), (low, name, ["d"]), (1, ["rice"], ["a", "b"])]
    records = [(name, ["a", "b"]), (name, ["a"]), (name, ["c"]), (name, []), (["stew"], ["a"])]
    linked = link_records(spark.createDataFrame(records, "words array<string>, tags array<string>"),
                          spark.createDataFrame(known, "id long, words array<string>, tags array<string>"), 0.75)
    assert {tuple(r.tags): (r.linked_id, r.similarity) for r in linked.collect()} == {
        ("a", "b"): (high, 1.0), ("a",): (5, 1.0), ("c",): (-7, 1.0), (): (low, 1.0)}
    assert "SortAggregate" not in linked._jdf.queryExecution().toString(), "all pairs are sorted"


def test_suggested_tags_beat_any_fixed_set(spark, sf001, tmp_path):
    partner, recipe = read_table(spark, sf001, "partner_recipe"), read_table(spark, sf001, "recipe")
    held_back = F.col("partner_recipe_id") % 5 == 0
    partner.withColumn("tag_list", F.when(~held_back, F.col("tag_list"))).write.parquet(f"{tmp_path}/partner_recipe.parquet")
    recipe.write.parquet(f"{tmp_path}/recipe.parquet")
    own = {r.partner_recipe_id: {t.lower() for t in _tags(r.tag_list)} for r in partner.where(held_back).collect() if _tags(r.tag_list)}
    given = {r.partner_recipe_id: {t.lower() for t in r.tags} for r in import_partner_recipes(spark, str(tmp_path)).where("suggested").collect()}
    total = sum(map(len, own.values()))
    score = 2 * sum(len(given[i] & tags) for i, tags in own.items()) / (total + sum(len(given[i]) for i in own))
    right, fixed = 0, 0.0
    for size, (_, n) in enumerate(Counter(t for tags in own.values() for t in tags).most_common(), 1):
        right += n
        fixed = max(fixed, 2 * right / (size * len(own) + total))
    assert score > 0.6 > fixed
