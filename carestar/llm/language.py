"""Language identification by compression.

Each language gets a dictionary of its own sample text.  A document is
compressed once with every dictionary, and the language whose dictionary makes
it smallest wins: shared words and endings cost only a few bits there.  Texts
are compressed in short pieces, so a long text cannot teach the compressor its
own language and drown out the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestar.llm.frames import id_remainder, read_table, tidy

UNDETERMINED = "und"
_NO_LETTERS = regex.compile(r"\P{L}+")


def _letters(text: str | None) -> str:
    """Lower-case words of letters, one blank apart; empty without letters."""
    return _NO_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_languages(docs: DataFrame, per_language: int = 60) -> dict[str, bytes]:
    """Sample text for each value of ``lang``, ready for :func:`identify`.

    ``docs`` has ``text`` and ``lang``; rows without either teach nothing.  The
    sample is bounded: ``per_language`` distinct texts in hash order, each of them whole.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    by_hash = Window.partitionBy("lang").orderBy("_h")
    hashed = labelled.select("lang", "text", F.xxhash64("text").alias("_h"))
    # Copies go before texts are numbered; only hashes are shuffled for that, not the texts.
    chosen = hashed.select("lang", "_h").distinct().withColumn("_n", F.row_number().over(by_hash)).where(F.col("_n") <= per_language)
    sample = hashed.join(F.broadcast(chosen.drop("_n")), ["lang", "_h"]).distinct()
    texts: dict[str, list[str]] = {}
    for row in sample.orderBy("lang", "_h", "text").collect():
        if letters := _letters(row["text"]):
            texts.setdefault(row["lang"], []).append(letters)
    return {lang: " ".join(parts).encode() for lang, parts in texts.items()}


class _Compressors:
    def __init__(self, dictionaries: dict[str, bytes], level: int, piece: int):
        self.piece = piece
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            raw = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=level)
            self.compressors.append(
                zstandard.ZstdCompressor(dict_data=raw, write_checksum=False, write_content_size=False, write_dict_id=False)
            )

    def judge(self, text: str | None) -> tuple[str, float]:
        """Language and score; see :func:`identify`."""
        letters = _letters(text).encode()
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        pieces = [letters[at : at + self.piece] for at in range(0, len(letters), self.piece)]
        sizes = sorted(
            (sum(len(c.compress(p)) for p in pieces), lang) for lang, c in zip(self.languages, self.compressors)
        )
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        (best, lang), (second, _) = sizes[:2]
        return lang, 1.0 - best / (2.0 * second)


def identify(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    min_margin: float = 0.005,
    level: int = 3,
    piece_bytes: int = 4096,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_rejected`` to every row of ``docs``.

    ``score`` is 0.5 when the two best dictionaries tie and nears 1 as the best
    one wins more clearly.  ``lang_rejected`` is true when the winner saves less
    than ``min_margin`` of the runner-up's size.  A null text and one without
    letters are ``und`` with score 0, and rejected.  Columns of ``docs`` with
    these three names are replaced.
    """
    kept = docs.drop("lang_pred", "score", "lang_rejected")
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("lang_rejected")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = _Compressors(shared.value, level, piece_bytes)
        for batch in batches:
            found = [compressors.judge(t.as_py()) for t in batch.column("text")]
            narrow = [2 * score - 1 < min_margin for _, score in found]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64()),
                    pa.array(narrow, pa.bool_()),
                ],
                names=[*batch.schema.names, "lang_pred", "score", "lang_rejected"],
            )

    return kept.mapInArrow(tidy(run), schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    remainder = id_remainder(F.col("doc_id"), 3)
    dictionaries = learn_languages(docs.where(remainder != 1))
    return identify(docs.select("doc_id", "text", (remainder == 1).alias("held_out")), dictionaries).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_rejected"
    )
