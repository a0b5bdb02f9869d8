from corpus import documents, nothing

from carestar.llm.repeats import remove_repeats


def _kept(rows, length):
    """By brute force: id, removed bytes and what remains of each text."""
    seen, found = set(), []
    for doc_id, text in sorted(((r.doc_id, r.text or "") for r in rows), key=lambda r: (r[0] is None, r[0] or 0)):
        data = text.encode()
        gone = set()
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone |= set(range(at, at + length))
            seen.add(data[at : at + length])
        found.append((doc_id, len(data), len(gone), bytes(b for at, b in enumerate(data) if at not in gone)))
    return sorted(found, key=str)


def _found(docs, **options):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in remove_repeats(docs, **options).collect()), key=str)


def test_what_is_left_equals_brute_force(spark):
    docs = documents(spark).where("doc_id is null or doc_id not in (3, 5)")
    assert _found(docs, slice_bytes=5000, bucket_bytes=9000) == _kept(docs.collect(), 100)


def test_runs_of_one_letter_and_the_shortest_strings(spark):
    texts = ["a" * 350, "x" * 30 + "a" * 120, "ab" * 200, "é" * 80, "z" * 100, "z" * 99, "z" * 101 + "q", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _found(docs) == _kept(docs.collect(), 100)


def test_no_documents(spark):
    assert remove_repeats(nothing(spark)).isEmpty()
