import re

from corpus import documents, nothing, words

from carestar.llm.contamination import decontaminate, find_benchmark_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _items(spark):
    base = words(1, 120)
    rows = [("a", " ".join(base[5:40])), ("b", ", ".join(base[30:60])), ("c", "One - two"), ("d", " ".join(words(99, 30))), ("e", None)]
    return spark.createDataFrame([*rows, rows[0], (None, " ".join(words(4, 12))), ("f", "?!")], "item_id string, text string")


def _expected(docs, items, window):
    windows = {}
    for item in items.collect():
        own = _words(item.text)
        for at in range(max(1, len(own) - window + 1) if own else 0):
            windows.setdefault(tuple(own[at : at + window]), set()).add(item.item_id)
    found = []
    for doc in docs.collect():
        own, hit, names = _words(doc.text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if (run := tuple(own[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    names |= windows[run]
        found.append((doc.doc_id, len(own), len(hit), sorted(names - {None})))
    return sorted(found, key=str)


def test_hits_equal_brute_force_in_one_block_and_in_several(spark):
    docs, items = documents(spark), _items(spark)
    for block_words in (100_000, 40):
        found = find_benchmark_words(docs, items, 10, block_words)
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"] or []) for r in found.collect()), key=str) == _expected(docs, items, 10)


def test_passages_are_cut_out_and_mostly_copied_documents_go(spark):
    passage = " ".join(words(99, 30))
    rows = [(1, f"Before. {passage}! After it all.".replace("After it", "After it " * 20)), (2, passage), (3, "clean text"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in decontaminate(docs, _items(spark)).collect()}
    assert left == {1: "Before. ! " + "After it " * 20 + " all.", 3: "clean text", 4: None}


def test_empty_tables(spark):
    docs = documents(spark)
    assert find_benchmark_words(docs, _items(spark).limit(0)).where("n_hit > 0").isEmpty()
    assert decontaminate(nothing(spark), _items(spark)).isEmpty()


def test_more_items_take_no_more_passes_over_the_texts(spark):
    docs, jobs = documents(spark), []
    for n in (2, 40):
        items = spark.createDataFrame([(str(k), " ".join(words(200 + k, 50))) for k in range(n)], "item_id string, text string")
        spark.sparkContext.setJobGroup(f"{n} items", "benchmark words")
        find_benchmark_words(docs, items, 10, 100)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} items")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[0] == jobs[1]
