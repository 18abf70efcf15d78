"""Names with typing errors against a comparison of all pairs. All names are made up."""

from __future__ import annotations

import random

import pytest

from panelmart.operators.names import similar_names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(rng: random.Random, name: str) -> str:
    for _ in range(rng.randrange(4)):
        at, letter = rng.randrange(len(name) + 1), rng.choice("aéZ 🙂")
        name = name[:at] + rng.choice([letter, letter + name[at : at + 1], ""]) + name[at + 1 :]
    return name


@pytest.mark.parametrize("long_name", [4, 9, 48])
def test_equals_a_comparison_of_all_pairs(spark, long_name):
    rng = random.Random(long_name)
    known = ["", "a", "ab", "xyz", "aaaaaaaaaa", " TELECOM A ", "TELECOM B", "TELECOM", None]
    known += ["".join(rng.choice("abc ") for _ in range(rng.randrange(1, 18))) for _ in range(40)]
    new = [misspelt(rng, rng.choice(known[:-41] + known[-40:]) or "") for _ in range(150)] + [None]
    frames = [spark.createDataFrame([(n,) for n in names], "group_name string") for names in (new, known)]
    found = sorted(map(tuple, similar_names(*frames, long_name=long_name).collect()))

    def form(name: str) -> str:
        return name.strip().lower()

    pairs = {(n, k) for n in new for k in known if n is not None and k is not None}
    expected = sorted((n, k, d) for n, k in pairs if (d := edits(form(n), form(k))) <= 2)
    assert found == expected and len(expected) > 100


def test_lists_of_forms_are_not_broadcast(spark):
    names = spark.range(50).selectExpr("concat('made-up name ', id) AS group_name")
    plan = similar_names(names, names)._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in plan]
    assert any("Generate explode" in line for line in plan)
    for at, line in enumerate(plan):
        if "BroadcastExchange" in line:
            end = next((i for i in range(at + 1, len(plan)) if depth[i] <= depth[at]), len(plan))
            assert not any("Generate" in below for below in plan[at:end])
