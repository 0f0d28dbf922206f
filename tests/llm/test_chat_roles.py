"""Recovered roles against a trial of all role sequences. The turns are made up for the test."""

from __future__ import annotations

from itertools import product

import numpy as np

from cirrus.llm import chat


def test_roles_are_the_most_likely_sequence(spark, monkeypatch):
    random = np.random.default_rng(4)
    first, after, seen = (np.log(random.dirichlet(np.full(n, 0.4), size)) for n, size in ((3, 1), (3, 3), (chat.FEATURES, 3)))
    first, seen, trust = first[0], np.maximum(seen, -12), 0.8
    monkeypatch.setattr(chat, "fit_model", lambda blocks: (first, after, seen))
    monkeypatch.setattr(chat, "CHUNK", 3)  # most conversations lie in several chunks
    markers = [None, None, *chat.ROLES]
    talks = {f"c{i:02}": [(markers[random.integers(5)], "word " * int(2 ** random.uniform(0, 8)) + "?" * int(random.integers(2)))
                          for _ in range(random.integers(1, 8))] for i in range(30)}
    rows = [(name, turn, role, text) for name, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    found = {(r.id, r.turn): chat.ROLES.index(r.role) for r in
             chat.recover_roles(spark.createDataFrame(rows, "id string, turn long, role string, text string"), trust).collect()}
    assert len(found) == len(rows)

    def likelihood(talk, roles):
        total = first[roles[0]] + sum(after[a, b] for a, b in zip(roles, roles[1:]))
        for (marker, text), role in zip(talk, roles):
            total += seen[role, chat._feature(text)]
            if marker:
                total += np.log(trust if chat.ROLES[role] == marker else (1 - trust) / 2)
        return total

    for name, talk in talks.items():
        best = max(likelihood(talk, roles) for roles in product(range(3), repeat=len(talk)))
        assert np.isclose(likelihood(talk, [found[name, turn] for turn in range(len(talk))]), best), name
