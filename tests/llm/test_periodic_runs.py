"""Runs of repeated passages against a plain search of all periods. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cirrus.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, least):
    """Every run, by trying all periods at all places; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at >= period:
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, period, length) for (start, length), period in found.items() if length >= least)


def test_runs_of_random_repeating_words():
    pick = random.Random(7)
    for _ in range(1500):
        words = []
        for _ in range(pick.randint(1, 6)):
            passage = [pick.randrange(pick.choice([2, 3])) for _ in range(pick.randint(1, 6))]
            words += (passage * 12)[:pick.randint(1, 25)]
        if pick.random() < 0.4:
            words = words + words[pick.randrange(len(words)):] + words
        words = words[:150]
        known = {w: i for i, w in enumerate(dict.fromkeys(words))}
        runs = find_runs(np.array([known[w] for w in words]), 2)
        assert sorted((s, p, n) for s, n, p in runs.tolist()) == plain_runs(words, 2)


def test_a_very_long_repetition_is_one_run():
    assert find_runs(np.tile(np.arange(7), 20_000)).tolist() == [[0, 140_000, 7]]


@pytest.mark.parametrize("extra", [(), ("runs", "collapsed", "N_Words")])
def test_texts_keep_one_period_of_each_run(spark, extra):
    loop = "say it again " * 5
    texts = ["before " + loop + "after", loop, None, "", " \n\t", "one", "é " * 12, "a b " * 5, "before " + loop + "after"]
    rows = [(i if i != 5 else None, t, *("old" for _ in extra)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{c} string" for c in extra)]))
    out = collapse_runs(docs)
    assert out.columns[:len(docs.columns)] == docs.columns
    n_words, runs, collapsed = out.columns[len(docs.columns):]
    results = [(r[n_words], [tuple(run) for run in r[runs]], r[collapsed]) for r in out.collect()]
    framed = (17, [(1, 15, 3)], "before say it again after")
    assert results == [framed, (15, [(0, 15, 3)], "say it again"), (0, [], ""), (0, [], ""), (0, [], ""),
                       (1, [], "one"), (12, [(0, 12, 1)], "é"), (10, [], "a b " * 4 + "a b"), framed]
    assert collapse_runs(docs.limit(0)).collect() == []
