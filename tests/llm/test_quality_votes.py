"""Verdicts of the voting quality rules against a plain estimate, text by text."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gazette.llm.quality_rules import ASSUMED, CLEAN, RATES, RULES, judge_quality, text_properties


def made_up_corpus() -> list[tuple[int, str]]:
    """Made up for the test: plain sentences, a third of them with a repeated phrase, and every tenth text with marks for words."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("etaoinshr", k=rng.randint(3, 7))) for _ in range(2000)]
    rows = []
    for i in range(600):
        lines = []
        for _ in range(12):
            line = rng.choices(vocabulary, k=9)
            if i % 10 == 0:
                line = [x for w in line for x in (w, "|")]
            lines.append(" ".join(line).capitalize() + ("" if i % 10 == 0 and rng.random() < 0.7 else "."))
        if i % 3 == 1:
            lines[3:6] = [lines[0]] * 3
        rows.append((i, "\n".join(lines)))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_corpus(), "doc_id long, text string").cache()


def test_votes_are_weighed_and_not_counted(docs):
    got = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert [i for i, r in got.items() if not r["kept"]] == [i for i in got if i % 10 == 0]
    assert any(r["kept"] and r["n_poor_votes"] for r in got.values())  # where all rules must pass, these would go


def test_posterior_equals_a_plain_estimate(docs):
    properties = text_properties(docs).toPandas().set_index("doc_id").sort_index()
    votes = np.zeros((len(properties), len(RULES)), int)
    for k, (poor, good) in enumerate(RULES.values()):
        asked = [x.replace("n_symbols = 0", "n_symbols == 0").replace("n_repeat_words = 0", "n_repeat_words == 0") for x in (poor, good)]
        for vote, condition in ((2, asked[1]), (1, asked[0])):
            column, _, limits = condition.partition(" between ")
            if condition == "false":
                continue
            if limits:
                low, high = limits.split(" and ")
                inside = properties.eval(f"{column.removesuffix(' not')} >= {low} and {column.removesuffix(' not')} <= {high}")
                hit = ~inside if column.endswith(" not") else inside
            else:
                hit = properties.eval(condition)
            votes[hit.to_numpy(), k] = vote
    clean, rates = CLEAN, {side: np.array([RATES[side]] * len(RULES)) for side in RATES}
    weight = {True: ASSUMED * CLEAN, False: ASSUMED * (1 - CLEAN)}
    each = range(len(RULES))
    for _ in range(300):
        likely = {side: np.prod([rates[side][k][votes[:, k]] for k in each], axis=0) for side in rates}
        p = clean * likely[True] / (clean * likely[True] + (1 - clean) * likely[False])
        for side, part in ((True, p), (False, 1 - p)):
            rates[side] = np.array([(np.bincount(votes[:, k], part, 3) + weight[side] * np.array(RATES[side])) / (part.sum() + weight[side])
                                    for k in each])
        clean = (p.sum() + weight[True]) / (len(p) + ASSUMED)
    got = {r["doc_id"]: r["p_clean"] for r in judge_quality(docs).collect()}
    assert np.allclose([got[i] for i in properties.index], p, atol=1e-4)
