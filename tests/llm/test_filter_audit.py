import re
from collections import Counter
from itertools import permutations

import pytest
from madeup import prose

from terrace.llm.filter_audit import audit, failure_sets, lattice_edges

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int, text string"
STEPS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def replayed(docs, labels):
    """Every order, filter by filter, over lists of documents."""
    first, parts = {}, {}
    for r in docs:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    for r in docs:
        text = r.text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": first[text] < r.doc_id,
        }
        quality, toxic = labels.get(r.doc_id, (None, None))
        parts.setdefault(r.lang or "", []).append(({f for f in failed if failed[f]}, quality == 1, toxic == 1))
    rows = {}
    for part, all_docs in parts.items():
        removed_in_all = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = all_docs
            for step, f in enumerate(order, 1):
                removed = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed_in_all[f] += len(removed)
                earlier = sum(f in d[0] for d in all_docs) - len(removed)
                only = sum(d[0] == {f} for d in all_docs)
                rows[part, order, step] = [len(left), len(removed), earlier, only, sum(d[1] for d in removed), sum(d[2] for d in removed)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_in_all[order[step - 1]])
    return {k: tuple(v) for k, v in rows.items()}


def test_every_order_matches_a_replay_over_the_documents(spark):
    texts = [prose(i, 150 + 30 * i) for i in range(5)]
    texts += [texts[4], texts[4], None, "", " \n", "Word word " * 150, "word " * 300, texts[3] + " $", "A B C", texts[4].upper()]
    docs = spark.createDataFrame(
        [(100 - i, t, ("en", "de", None, "")[i % 4], "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, failed string"
    )
    labels = {100: (1, 0), 96: (1, 1), 95: (0, 1), 94: (None, None), 7: (1, 1)}
    rated = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()], LABELS)
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in STEPS) for r in audit(failure_sets(docs, rated)).collect()}
    assert got == replayed(docs.collect(), labels)


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, None, ""), (1, 0, 1, ""), (None, 1, 1, "")], LABELS)
    assert audit(failure_sets(no_docs, labels)).count() == 0
    rows = audit(failure_sets(odd_docs, labels)).where("step = 5").groupBy("part").agg({"kept": "min", "filter_order": "count"}).collect()
    assert {r[0] for r in rows} == {"en", ""} and all(r["count(filter_order)"] == 120 for r in rows)


@pytest.mark.parametrize("n,orders", [(1, 1), (3, 6), (5, 120)])
def test_each_filter_is_used_once_by_every_order(n, orders):
    edges = lattice_edges(n)
    assert all(sum(uses for (_, bit), uses in edges.items() if bit == 1 << i) == orders for i in range(n))
