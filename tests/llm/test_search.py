import math
import re
from collections import Counter

import pytest
from corpus import documents, nothing

from carestar.llm.search import documents_for_benchmark, search


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower))


def _expected(docs, items, k):
    docs = [(doc.doc_id, _terms(doc.text)) for doc in docs]
    n_docs, n_words = sum(bool(own) for _, own in docs), sum(sum(own.values()) for _, own in docs)
    holding = Counter(term for _, own in docs for term in own)
    found = []
    for item_id, text in {(item.item_id, item.text) for item in items}:
        scores = []
        for doc_id, own in docs:
            length = 75 + 25 * sum(own.values()) * n_docs // max(1, n_words)
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * (10**9 * own[term] // (1000 * own[term] + 12 * length))
                for term, times in _terms(text).items()
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        best = sorted(scores, key=lambda s: s[:3])[:k]
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(best, 1)]
    return sorted(found, key=str)


def test_ranking_equals_brute_force(spark, data_root):
    folder = str(data_root / "odd")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    assert sorted(map(tuple, documents_for_benchmark(spark, folder).collect()), key=str) == _expected(docs, items, 20)


@pytest.mark.parametrize("k, block_words, postings", [(3, 100_000, 1 << 20), (5, 2000, 40)])
def test_blocks_segments_and_ties(spark, k, block_words, postings):
    docs = documents(spark).repartition(3)
    items = docs.selectExpr("doc_id item_id", "text").where("item_id % 4 = 1 or item_id is null or text is null")
    found = search(docs, items, k, block_words, postings)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs.collect(), items.collect(), k)


def test_empty_tables(spark):
    items = documents(spark).selectExpr("doc_id item_id", "text")
    assert search(nothing(spark), items).isEmpty()
    assert search(documents(spark), items.limit(0)).isEmpty()
