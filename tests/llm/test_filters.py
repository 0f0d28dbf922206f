"""Quality rules, quality classifier, near duplicates and secrets against plain versions.

All texts, credentials included, are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from cirrus.llm import quality_classifier, quality_rules, secrets, simhash

DOCS = "doc_id long, text string, source string, lang string, n_words int, _body string"
PROSE = "\n".join(f"The {a} of the {b} was in a house that is for {a}{b} and with {b} stones." for a, b in
                  zip(["cat", "dog", "bird", "man", "sea", "sun", "road"], ["hill", "lake", "town", "ship", "tree", "door", "lamp"]))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [PROSE, PROSE, None, "", " \n\t ", "one two three", "a b c a b c a b c " * 30, "### $$$ %%% " * 40, PROSE + " tail", "x\n\nx\nx ", "é É ñ " * 20]
    rows = [(i, t, "site", "en", -1, "kept") for i, t in enumerate(texts)] + [(0, PROSE, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_measures_match_a_plain_count(docs):
    for row in quality_rules.measure(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), len(re.findall(r"[#*$%&|<>]", text)))


def test_rules_keep_prose_with_its_columns(docs):
    kept = quality_rules.keep_well_formed(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 0, 1, 8]
    assert quality_rules.keep_well_formed(docs.limit(0)).count() == 0


def test_classifier_separates_labelled_documents_and_takes_odd_rows(spark, docs):
    labelled = spark.createDataFrame([(i, PROSE[i:], 1) for i in range(30)] + [(100 + i, "### no&&& %%% " * (i + 5), 0) for i in range(30)] + [(999, None, None)],
                                     "id long, text string, label int")
    model = quality_classifier.fit_text_model(labelled)
    kept = quality_classifier.keep_good(docs, model)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and {0, 1, 8} <= set(ids) and 7 not in ids and ids.count(0) == 2
    assert quality_classifier.keep_good(docs.limit(0), model).count() == 0


def test_small_sites_are_drawn_to_the_corpus(spark):
    rows = [("good", "a", 0.9)] * 900 + [("bad", "a", 0.1)] * 900 + [("tiny", None, 0.1)]
    shift = {r.site: r.shift for r in quality_classifier.section_odds(spark.createDataFrame(rows, "site string, section string, p double")).collect()}
    assert shift["good"] > 0 > shift["bad"] and abs(shift["tiny"]) < 0.5 * abs(shift["bad"])


def _grouped(prints: dict[int, int]) -> dict[int, int]:
    root = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[a] < root[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[b], changed = root[a], True
    return root


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in (PROSE, "One", "two Words", "ÀB c d e f"):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split()
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 4) % (1 << 64) == expected
    assert simhash.fingerprint(None, 4) == simhash.fingerprint(" \n", 4) == 0


def test_all_links_of_up_to_four_bits_are_found(spark):
    rng = np.random.default_rng(7)
    prints = {}
    for start in rng.integers(0, 1 << 63, 60).tolist():
        for _ in range(6):  # chains: each differs from the one before in up to five bits
            prints[len(prints)] = start
            for bit in rng.choice(64, rng.integers(1, 6), replace=False).tolist():
                start ^= 1 << bit
    rows = [(doc, p - (1 << 64) if p >= 1 << 63 else p) for doc, p in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "doc long, fingerprint long"))
    found = {r.node: r.root for r in simhash.component_roots(links).collect()}
    assert {doc: found.get(doc, doc) for doc in prints} == _grouped(prints)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_of_each_group(docs)
    ids = sorted(r.doc_id for r in kept.collect())
    assert kept.columns == docs.columns and 1 not in ids and 0 in ids and 2 in ids and 3 not in ids and 4 not in ids
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_rows_and_rows_without_key_are_copies_too(spark):
    other = "Nothing here is like the text above, so it makes a group of its own."
    rows = [(None, PROSE), (4, PROSE), (4, PROSE), (7, PROSE), (None, other), (None, other), (None, other)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(4, PROSE), (None, other)])


def test_secrets_are_found_once_per_blob_and_joined_to_every_path(spark, tmp_path):
    text = 'x token = "abcdefgh12" AKIA' + "B" * 12 + " password=short " + "0f" * 16
    rows = [("a", text), ("b", text), ("c", None), ("d", "plain"), ("a", "API_KEY: 12345678é")]
    texts = spark.createDataFrame(rows, "id string, text string")
    ledger = str(tmp_path / "ledger")
    found = sorted((r.id, [tuple(f) for f in r.findings]) for r in secrets.scan_unseen(texts, ledger).collect())
    three = [("assign", 2, 21), ("access", 23, 39), ("hex", 55, 87)]
    assert found == [("a", [("assign", 0, 17)]), ("a", three), ("b", three), ("c", []), ("d", [])]
    before = spark.read.parquet(ledger).count()
    assert before == 4  # different texts
    assert secrets.scan_unseen(texts, ledger).count() == 5 and spark.read.parquet(ledger).count() == before
    changed = (*secrets.RULES[:2], secrets.Rule("hex", r"[0-9a-f]{64,}", 0, 64))
    secrets.scan_unseen(texts, ledger, changed)
    assert {len(r.versions) for r in spark.read.parquet(ledger).collect()} == {1, 3}


def test_redaction_masks_only_secrets(spark, tmp_path):
    rows = [(1, "é token=abcdefgh1 end", 1), (2, "clean", 2), (None, None, 3)]
    clean = secrets.redact(spark.createDataFrame(rows, "doc_id long, text string, blob int"), str(tmp_path / "ledger"))
    assert sorted(clean.collect(), key=lambda r: r.blob) == [(1, "é [secret] end", 1), (2, "clean", 2), (None, None, 3)]
