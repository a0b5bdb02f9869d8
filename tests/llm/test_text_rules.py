"""Language, quality, personal data, URL and mixing operators."""

import hashlib
import re
from collections import Counter

import pytest
from corpus import documents, nothing
from pyspark.sql import functions as F

from carestar.llm.frames import hash_sample, id_remainder
from carestar.llm.language import identify, learn_languages
from carestar.llm.mixing import mix, mixing_thresholds
from carestar.llm.personal_data import FORMATS, documents_with_personal_data, find_personal_data
from carestar.llm.quality import scored_documents
from carestar.llm.rules import order_rules, passes, standard_rules, with_text_counts
from carestar.llm.urls import judge_urls


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "odd/documents.parquet")).drop("score").withColumn("score", F.lit("clashes"))
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    found = identify(docs.where(held_out), learn_languages(docs.where(~held_out)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_texts_without_letters_have_no_language(spark):
    learned = {"en": b"the words of this language", "de": b"die worte dieser sprache"}
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3",), ("½ ²",), ("the words of this",)], "text string")
    assert [(r.lang_pred, r.lang_rejected) for r in identify(odd, learned).collect()] == [("und", True)] * 4 + [("en", False)]
    assert learn_languages(nothing(spark)) == {}


def test_copies_take_no_place_in_the_sample_of_a_language(spark):
    texts = spark.createDataFrame([("en", "first words"), ("en", "second words"), ("en", "third words")], "lang string, text string")
    copied = texts.crossJoin(spark.range(301))
    assert learn_languages(copied) == learn_languages(texts)
    assert len(learn_languages(copied)["en"].split()) == 6


def test_quality_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    scored = scored_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.9


def test_text_counts_equal_brute_force(spark):
    docs = documents(spark)
    expected = []
    for doc in docs.collect():
        text = doc.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(runs)
        inside = {k + n for k, run in enumerate(runs) if often[run] > 1 for n in range(3)}
        lines = Counter(line for line in text.split("\n") if line.strip(" \t\n\v\f\r"))
        expected.append((doc.doc_id, len(words), sum(map(len, words)), sum(lines.values()) - len(lines), len(inside)))
    found = with_text_counts(docs).select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_the_order_of_rules_does_not_change_the_verdict(spark):
    rows = [("A quiet line of plain prose.",), ("LOUD!! WORDS!!",), ("a$$$ b### c***",), ("same\nsame\nsame",), (None,)]
    counted = with_text_counts(spark.createDataFrame(rows, "text string"))
    rules = order_rules(counted, standard_rules())
    verdicts = [[r[0] for r in counted.select(passes(order)).collect()] for order in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1] == [True, False, False, False, True]


def test_fixed_formats_of_personal_data(spark):
    # All of these are made up for the test.
    texts = ["a@b.c_d@e.f x.y@z", "1.2.3.4.5.6.7.8 001.02.3.256 9.9.9 10.0.0.1 1.2.3.0999", "call +1 (017) 555-7713 or +12", "é 4845 1681 1440 7329, 4845168114407320", None]
    docs = spark.createDataFrame([(n, t, "clash") for n, t in enumerate(texts)], "doc_id long, text string, base string")
    found = {r.doc_id: [(FORMATS[s.kind][0], s.value) for s in r.base] for r in find_personal_data(docs).collect()}
    assert found == {
        0: [("email", "a@b.c"), ("email", "_d@e.f")],
        1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "10.0.0.1")],
        2: [("phone", "+1 (017) 555-7713")],
        3: [("card", "4845 1681 1440 7329")],
        4: [],
    }


def _luhn(digits):
    doubled = [int(d) * (2 if n % 2 else 1) for n, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _formats(text):
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    spans = [
        (m.start(), n, kind, m.end()) for n, (kind, (pattern, fits)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if fits(m[0])
    ]
    listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
    return (*[sum(s[2] == kind for s in spans) for kind in kinds], hashlib.sha256(listed.encode()).hexdigest())


def test_counts_of_personal_data_equal_plain_patterns(spark, data_root):
    folder = str(data_root / "odd")
    expected = [(doc.doc_id, *_formats(doc.text)) for doc in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    found = documents_with_personal_data(spark, folder).select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_documents_have_no_personal_data(spark):
    assert find_personal_data(nothing(spark)).isEmpty()


def test_patterns_find_identifiers_without_a_fixed_format(spark):
    # Card numbers made up for the test; the last one fails its check digit.
    cards = ["4000123412340004", "4000123412451371", "4000123412562748", "4000123412674113", "4000123412785489", "4000123412896856"]
    rows = [(n, f"paid by card {card} today") for n, card in enumerate([*cards, "4000123412340005"])] + [(9, "lot 12345678 is sold")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(r.doc_id, r.extra[0].value) for r in found.where("size(extra) > 0").collect()] == [(6, "4000123412340005")]


def test_words_around_any_known_value_find_identifiers_with_few_digits(spark):
    # Addresses and card numbers made up for the test; the last of each is in no fixed format.
    mails = [f"write to user{n}@mail.example now" for n in range(6)] + ["é write to user7(at) or write to user.seven now"]
    hosts = [f"seen from 10.20.30.{n + 1}, again" for n in range(6)] + ["seen from host-7, again"]
    cards = ["4000 1234 1234 0004", "4000 1234 1245 1371", "4000 1234 1256 2748", "4000 1234 1267 4113", "4000 1234 1278 5489"]
    paid = [f"card {card} paid" for card in cards] + ["card 12345 paid"]
    docs = spark.createDataFrame([(text,) for text in [*mails, *hosts, *paid, "the host-9 and 54321 stay"]], "text string")
    found = find_personal_data(docs.withColumn("copy", F.col("text"))).where("size(extra) > 0").collect()
    assert sorted(s.value for r in found for s in r.extra) == ["12345", "host-7", "user.seven"]
    assert all(r.copy[s.start : s.end] == s.value for r in found for s in r.extra)


def test_known_values_are_found_where_no_format_fits(spark):
    # Card numbers made up for the test; side by side they read as one number that is too long.
    docs = spark.createDataFrame([(0, "paid by 4000123412340004 today"), (1, "é 4000123412340004 4000123412451371")], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.value) for s in r.extra] for r in find_personal_data(docs).collect()}
    assert found == {0: [], 1: [(2, 18, "4000123412340004")]}


def test_url_rules_and_distrust_against_links(spark):
    rows = [
        ("HTTP://A.Example.NET/en/x?q", None, ("a.example.net", "/en/x", "example.net/en/", "allow")),
        ("http://net/de", None, ("net", "/de", "net/", "block")),
        ("http://farm.info/1", '<a href="http://net/de"><a href=//bad.net/x>', ("farm.info", "/1", None, "block")),
        ("http://fine.info/1", '<a href="https://a.example.net/en/x">', ("fine.info", "/1", None, "allow")),
        ("http://bad.net", None, ("bad.net", "", None, "allow")),
        ("http://bad.net/a", None, ("bad.net", "/a", "net/", "block")),
        ("no host", "<a href=/x>", ("", "", None, "allow")),
        (None, None, ("", "", None, "allow")),
    ]
    pages = spark.createDataFrame([(n, url, html) for n, (url, html, _) in enumerate(rows)], "page_id long, url string, html string")
    found = judge_urls(pages).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == [expected for _, _, expected in rows]
    assert judge_urls(pages.limit(0)).isEmpty()


def test_sources_come_near_their_targets(spark):
    rows = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.array_join(F.array_repeat(F.lit("w"), (F.col("id") % 9).cast("int")), " ").alias("text"),
        F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 50 == 1, "b").when(F.col("id") % 7 > 0, "c").alias("source"),
        F.lit(0).alias("target"),
    )
    size = F.size(F.filter(F.split("text", " "), lambda w: w != ""))
    mixed = mix(rows, mixing_thresholds(rows)).withColumn("size", size)
    assert mixed.count() == 6000 and mixed.where("copies not between 0 and 3").isEmpty()
    by_source = {r.source: r for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum("size").alias("size"), F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    total = sum(r["size"] for r in by_source.values())
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    assert by_source["b"].target == 3 * by_source["b"]["size"]
    assert by_source["c"].target == pytest.approx(3 * by_source["a"].target) or by_source["c"].target == 3 * by_source["c"]["size"]
    for r in by_source.values():
        assert r.taken == pytest.approx(r.target, abs=20)
    assert mix(nothing(spark), mixing_thresholds(nothing(spark))).isEmpty()


def test_a_source_without_words_is_taken_with_nothing(spark):
    rows = spark.createDataFrame([(1, "", "empty"), (2, None, "empty"), (3, "some words", "full")], "doc_id long, text string, source string")
    found = mix(rows, mixing_thresholds(rows)).where("source = 'empty'").select("source_size", "target", "copies").collect()
    assert [tuple(r) for r in found] == [(0, 0.0, 0)] * 2


def test_a_hash_sample_has_about_the_size_asked_for(spark):
    ids = spark.range(20_000).repartition(7)
    chosen = {r.id for r in hash_sample(ids, "id", 1000).collect()}
    assert 850 < len(chosen) < 1150 and max(chosen) > 15_000
    assert chosen == {r.id for r in hash_sample(ids.coalesce(1), "id", 1000).collect()}
    assert hash_sample(ids, "id", 20_000).count() == 20_000 and hash_sample(ids.limit(0), "id", 5).isEmpty()
