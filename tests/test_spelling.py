"""Place correction against all pairs, on made-up names."""

import random

from larder.operators.spelling import correct_places, one_edit_apart


def _apart(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns one name into the other."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def test_names_one_edit_apart_equal_all_pairs(spark):
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abé ") for _ in range(rng.randrange(1, 6))) for _ in range(250)})
    names = [(w, rng.choice(["X", "Y", None])) for w in words] + [("a" * 5_000, "X")]
    known = [(w, rng.choice("XY")) for w in words[::2]]
    frames = [spark.createDataFrame(rows, "name string, state string") for rows in (names, known)]
    got = sorted(map(tuple, one_edit_apart(*frames, "name", "state").select("state", "name", "_known").collect()))
    assert got == sorted((s, n, k) for n, s in names for k, t in known if s == t and _apart(n, k)) and len(got) > 50


def test_nearer_candidates_come_first(spark):
    gazetteer = [("SPRINGFIELD", "IL"), ("SPRINGFIELD", "MO"), ("DOVER", "DE"), ("DOVES", "DE"), ("SALEM", "OR"), ("", "OR"), (None, "OR")]
    places = [("SALEM", "OR"), ("SALEN", "OR"), ("SALEM", "WA"), ("SALEM", None), ("DOVEX", "DE"), ("SPRINGFIELD", "TX"), ("SALEN", "WA"),
              (None, "OR")]
    frames = [spark.createDataFrame(rows, "city string, state string") for rows in (places, gazetteer)]
    got = {(r.city, r.state): (r.candidates, r.right_city if r.candidates == 1 else None) for r in correct_places(*frames).collect()}
    assert got == {("SALEM", "OR"): (1, "SALEM"), ("SALEN", "OR"): (1, "SALEM"), ("SALEM", "WA"): (1, "SALEM"), ("SALEM", None): (1, "SALEM"),
                   ("DOVEX", "DE"): (2, None), ("SPRINGFIELD", "TX"): (2, None)}
