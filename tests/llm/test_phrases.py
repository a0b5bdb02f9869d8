import hashlib
import re

import pytest
from corpus import documents, nothing

from carestar.llm.phrases import documents_without_repeated_passages, remove_repeated_passages


def _expected(docs, words):
    seen, found = set(), []
    for doc in sorted(docs, key=lambda d: (d.doc_id is None, d.doc_id or 0)):
        own = re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")
        gone = set()
        for at in range(len(own) - words + 1):
            window = tuple(own[at : at + words])
            if window in seen:
                gone.update(range(at, at + words))
            seen.add(window)
        found.append((doc.doc_id, len(own), len(gone), " ".join(w for n, w in enumerate(own) if n not in gone)))
    return sorted(found, key=str)


def test_kept_words_equal_brute_force(spark, data_root):
    folder = str(data_root / "odd")
    expected = _expected(spark.read.parquet(f"{folder}/documents.parquet").collect(), 20)
    digests = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected]
    assert sorted(map(tuple, documents_without_repeated_passages(spark, folder).collect()), key=str) == sorted(digests, key=str)


@pytest.mark.parametrize("words, slice_bytes", [(20, 1 << 20), (7, 6000)])
def test_repeats_within_and_between_slices(spark, words, slice_bytes):
    # Made-up texts: one word many times, a passage at the end of another, and copies with other white space.
    made = [(100, "again " * 90), (101, "again\n" * 40 + "but not " * 30), (102, "a b c d e f g h " * 9), (103, "x d e f g h a b c y")]
    docs = documents(spark).where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame(made, docs.schema)).repartition(3)
    found = remove_repeated_passages(docs, words, slice_bytes, bucket_bytes=5000)
    assert sorted(map(tuple, found.collect()), key=str) == _expected(docs.collect(), words)


def test_rows_with_one_id_or_none_keep_one_copy(spark):
    docs = documents(spark)
    found = remove_repeated_passages(docs)
    assert found.count() == docs.count()
    assert found.agg({"n_removed": "sum"}).first()[0] == sum(r[2] for r in _expected(docs.collect(), 20))


def test_no_documents(spark):
    assert remove_repeated_passages(nothing(spark)).isEmpty()
