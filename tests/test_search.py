"""Search texts against all recipes, with words of several scripts, on made-up rows."""

import json
import unicodedata

from larder.plans.recipes import search_catalogue_gaps
from larder.sources import SCHEMAS, read_tables


def words(*texts):
    text = "\n".join(t for t in texts if t is not None).lower()
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return set(kept.split())


def assert_gaps(spark, data_dir, asked, catalogue):
    got = {r["query"]: (r.searches, r.recipes) for r in search_catalogue_gaps(spark, data_dir).collect()}
    assert got == {q: (n, sum(bool(words(q)) and words(q) <= r for r in catalogue)) for q, n in asked.items()}


def test_words_of_any_script_and_length(spark, tmp_path):
    recipes = [(1, "Gluten-Free Bread", ["vegan", None]), (2, None, ["gluten-free", " Crème brûlée "]), (3, "पकौड़ा चाट", None),
               (4, "Ragù No. 7", []), (50_000, "bread " + " ".join(f"w{i}" for i in range(500)), ["gluten", "FREE"]), (6, None, None)]
    long = " ".join(f"w{i}" for i in range(499, -1, -1))
    searches = ["gluten free", "Gluten  FREE", "free free gluten!", "creme", "crème", "पकौड़ा", "ragù 7", "...", " ", None, "bread vegan", long, long + " x"]
    rows = [(i, None, None, json.dumps({"event": "Search", "query": q})) for i, q in enumerate(searches)]
    rows += [rows[0], (99, None, None, json.dumps({"event": "login", "query": "bread"}))]
    spark.createDataFrame(recipes, SCHEMAS["recipe"]).write.parquet(f"{tmp_path}/recipe.parquet")
    spark.createDataFrame(rows, SCHEMAS["website_activity"]).write.parquet(f"{tmp_path}/website_activity.parquet")
    asked = {"gluten free": 2} | {q: 1 for q in searches if q and q.strip() and "luten  " not in q and q != "gluten free"}
    assert_gaps(spark, str(tmp_path), asked, [words(name, *(tags or [])) for _, name, tags in recipes])


def test_whole_tables(spark, sf001):
    activity, recipe = read_tables(spark, sf001, "website_activity", "recipe")
    asked = {}
    for row in activity.distinct().collect():
        try:
            found = json.loads(row.event_details or "")
        except ValueError:
            continue
        query = " ".join(str(found.get("query") or "").lower().split()) if isinstance(found, dict) else ""
        if query and str(found.get("event")).lower() == "search":
            asked.setdefault(query, set()).add(row.event_id)
    catalogue = [words(r.recipe_name, *(r.tag_list or [])) for r in recipe.collect()]
    assert_gaps(spark, sf001, {q: len(ids) for q, ids in asked.items()}, catalogue)
