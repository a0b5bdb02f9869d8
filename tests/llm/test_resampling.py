import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from corpus import documents, nothing

from carestar.llm.resampling import BUCKETS, documents_like_benchmark, resample


def _features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % BUCKETS for run in runs]


def _expected(docs, items):
    found = {doc.doc_id: _features(doc.text) for doc in docs}
    corpus = Counter(b for _, own in found.values() for b in own)
    target = Counter(b for item in items for b in _features(item.text)[1])
    every, wanted = sum(corpus.values()), sum(target.values())
    rows = []
    for doc_id, (words, own) in found.items():
        weight = sum(
            math.floor(1000 * math.log((target[b] + 1) * (every + BUCKETS) / ((corpus[b] + 1) * (wanted + BUCKETS)))) for b in own
        )
        uniform = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None, words])
    fits = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(fits[: 5 * len(fits) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


def test_scores_and_draws_equal_brute_force(spark, data_root):
    folder = str(data_root / "odd")
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("documents", "benchmark"))
    assert sorted(map(tuple, documents_like_benchmark(spark, folder).collect())) == _expected(docs, items)


def test_drawn_rows_are_whole_and_resemble_the_target(spark):
    rng = random.Random(5)
    # Made-up texts of two subjects with words of their own.
    texts = [" ".join(rng.choices([f"{'ab'[n % 2]}{k}" for k in range(50)], k=60)) for n in range(400)]
    docs = spark.createDataFrame([(n, "kept", text) for n, text in enumerate(texts)], "doc_id long, rank string, text string")
    drawn = resample(docs.where("doc_id < 200"), docs.where("doc_id >= 200 and doc_id % 2 = 0").select("text"), percent=20)
    assert drawn.columns == docs.columns and drawn.exceptAll(docs).isEmpty()
    assert drawn.count() == 40 and drawn.where("doc_id % 2 = 0").count() == 40


def test_empty_tables(spark):
    docs = documents(spark)
    assert resample(nothing(spark), docs).isEmpty()
    assert resample(docs, nothing(spark), percent=50).count() > 0
