"""Filter interactions equal those of running every order on every document."""

from __future__ import annotations

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from wellspring.llm import filter_audit

# made up for the test: failures of three filters, and whether the document is good
ROWS = [
    (1, "en", True, False, True, True), (2, "en", False, False, False, True), (3, "en", True, True, True, False),
    (4, "en", None, True, False, None), (5, None, True, True, False, True), (5, None, True, True, False, True), (None, "de", False, False, True, False),
]
SCHEMA = "doc_id long, lang string, a boolean, b boolean, c boolean, good boolean"


def run_each_order(rows):
    steps, shapley = {}, {}
    for part in {r[1] for r in rows}:
        mine = [(dict(zip("ABC", r[2:5], strict=True)), r[5]) for r in rows if r[1] == part]
        for order in permutations("ABC"):
            left = list(mine)
            for step, name in enumerate(order, 1):
                out = [d for d in left if d[0][name]]
                left = [d for d in left if not d[0][name]]
                fails = [d for d in mine if d[0][name]]
                alone = [d for d in fails if sum(bool(x) for x in d[0].values()) == 1]
                steps[part, "".join(order), step] = [len(left), len(out), len(fails) - len(out), len(alone), sum(bool(d[1]) for d in out)]
                shapley[part, name] = shapley.get((part, name), 0) + len(out)
    return {(*key, *figures, shapley[key[0], key[1][key[2] - 1]]) for key, figures in steps.items()}


def test_equals_running_every_order(spark):
    failures = {"A": F.col("a"), "B": F.col("b"), "C": F.col("c")}
    docs = spark.createDataFrame(ROWS, SCHEMA)
    result = filter_audit.audit(docs, failures, "lang", {"good_lost": F.col("good")})
    assert result.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "shapley"]
    assert {tuple(r) for r in result.collect()} == run_each_order(ROWS)
    assert result.count() == 3 * 6 * 3
    assert filter_audit.audit(docs.limit(0), failures, "lang", {}).count() == 0


def test_only_rows_after_the_first_with_a_text_repeat_it(spark):
    rows = [(3, "x"), (1, "x"), (2, "y"), (None, "y"), (None, "z"), (1, "x")]
    found = filter_audit.repeats_earlier(spark.createDataFrame(rows, "id long, digest string"), "id", "digest").collect()
    assert sorted((r["id"] or 0, r["digest"], r["repeated"]) for r in found) == [
        (0, "y", True), (0, "z", False), (1, "x", False), (1, "x", False), (2, "y", False), (3, "x", True),
    ]


def test_needs_filters_of_one_letter(spark):
    with pytest.raises(ValueError):
        filter_audit.audit(spark.createDataFrame(ROWS, SCHEMA), {"ab": F.col("a")}, "lang", {})
