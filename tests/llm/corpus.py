"""Small made-up corpora for the tests, with odd rows: nulls, empty and long texts, repeated ids and rows."""

from __future__ import annotations

import random

_SYLLABLES = ["ta", "re", "mi", "lo", "sun", "ker", "vo", "nel", "é", "dri"]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def texts() -> list[str | None]:
    base = words(1, 120)
    near = [base[:k] + ["other"] + base[k + 1 :] for k in range(0, 120, 9)]
    far = [[w if n % 6 else f"x{k}n{n}" for n, w in enumerate(base)] for k in range(12)]
    plain = [words(seed, 20 + 15 * seed) for seed in range(2, 9)]
    made = [" ".join(w) for w in [base, base, *near, *far, *plain]]
    return [
        *made,
        made[0].upper(),
        made[-1] + "\n" + made[-2],
        " ".join(words(30, 6000)),
        "one two",
        "word",
        "",
        " \n\t ",
        None,
        None,
    ]


def documents(spark):
    """``doc_id, text`` and columns that clash with names the operators use; two ids and one row repeat, one id is null."""
    rows = [(n, text, "lang", 7.0, "kept") for n, text in enumerate(texts())]
    rows += [rows[3], (5, "one two", "lang", 7.0, "kept"), (None, rows[0][1], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, score double, node string")


def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
