"""Personal data in texts: fixed formats first, then identifiers known by their company.

Addresses, card numbers and phone numbers in their usual formats are found by
pattern.  They are the seeds of a second search.  The words around them make lexical
patterns, whose instances are all tokens that stand between the same words; a pattern
is as good as the share of its instances that are known, an identifier as good as its
best pattern, and some rounds of this find identifiers that no fixed format describes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.llm.frames import read_table, staged
from carestar.operators.relational import bounded_broadcast

# Quantifiers are possessive and runs are entered at their start only, so that no text takes quadratic time.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Tokens that resemble a fixed format: six digits or more, an ``@``, or numbers joined by dots.
LIKELY = r"@|^(?:[^0-9]*+[0-9]){6}|[0-9]\.[0-9]++\.[0-9]"

#: Stand-ins, one for each of ``_PLAIN``, that hold a known value together as one marked token of the same length.
_PLAIN = "0123456789 ()@"
_MARKS = "".join(chr(0xE000 + n) for n in range(len(_PLAIN)))
_BETWEEN = rf"[^\p{{L}}\p{{M}}\p{{N}}_@.%+{_MARKS}-]++"

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]++", "")


#: Kind, pattern, and what a match must also meet; in the order of kinds.
FORMATS = (
    ("email", EMAIL, None),
    ("ip", IP, lambda value: value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    ("card", CARD, lambda value: F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))),
    ("phone", PHONE, lambda value: F.length(_digits(value)).between(10, 15)),
)
FOUND = "identifier"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches as an array of ``start, kind, end, value``; positions count characters from 0."""
    values, between = F.regexp_extract_all(text, F.lit(pattern), 0), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["between"])
        end = start + F.length(piece["value"])
        own = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(own)).alias("found"))

    pieces = F.filter(F.arrays_zip(between.alias("between"), values.alias("value")), lambda piece: piece["value"].isNotNull())
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), add)
    return F.when(text.rlike(pattern), walked["found"]).otherwise(empty)


def _checked(spans: Column, check) -> Column:
    return F.filter(spans, lambda span: check(span["value"])) if check else spans


def _number_of(kind: int) -> Column:
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def _listed(spans: Column, names: tuple[str, ...]) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    kinds = F.array(*[F.lit(name) for name in names])
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def _marked(text: Column, spans: Column) -> Column:
    """``text`` with the characters of ``spans`` replaced by their stand-ins; positions stay."""
    clean = F.translate(text, _MARKS, "\uFFFD" * len(_MARKS))

    def add(so_far: Column, span: Column) -> Column:
        start, end = F.greatest(so_far["at"], span["start"]), F.greatest(so_far["at"], span["end"])
        own = F.translate(F.substring(clean, start + 1, end - start), _PLAIN, _MARKS)
        return F.struct(end.alias("at"), F.concat(so_far["out"], F.substring(clean, so_far["at"] + 1, start - so_far["at"]), own).alias("out"))

    done = F.aggregate(F.sort_array(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add)
    return F.when(F.size(spans) == 0, clean).otherwise(F.concat(done["out"], F.substring(clean, done["at"] + 1, F.length(clean))))


def _tokens(rows: DataFrame) -> DataFrame:
    """``_row, at, word, before, after, context`` of every token; ``at`` counts the tokens of a text from 0."""
    words = rows.select("_row", F.split("_marked", _BETWEEN, -1).alias("_words"), F.regexp_extract_all("_marked", F.lit(_BETWEEN), 0).alias("_gaps"))
    start = F.array(F.lit(""))
    around = F.arrays_zip(
        F.col("_words").alias("word"),
        F.concat(start, F.slice("_words", 1, F.size("_words") - 1)).alias("before"),
        F.concat(start, "_gaps").alias("gap_before"),
        F.concat("_gaps", start).alias("gap_after"),
        F.concat(F.slice("_words", 2, F.size("_words")), start).alias("after"),
    )
    each = words.select("_row", F.posexplode(around).alias("at", "t")).where("t.word != ''")
    return each.select(
        "_row", "at", "t.word", F.lower(F.concat("t.before", "t.gap_before")).alias("before"), F.lower(F.concat("t.gap_after", "t.after")).alias("after")
    ).withColumn("context", F.xxhash64("before", "after"))


def _contexts(rows: DataFrame, least_known: float) -> DataFrame:
    """Word pairs that stand around known values, and around little else.

    Most pairs around a known value are common words, with countless other tokens
    between them.  Such a pair can never become a confident pattern, so it goes
    before its tokens are written anywhere; what is left grows with the known values.
    """
    marked = F.col("word").rlike(f"[{_MARKS}]")
    known = _tokens(rows.where(F.size("base") > 0)).where(marked).groupBy("context").agg(F.count("*").alias("_known"))
    known = staged(known, "known-contexts")
    every = _tokens(rows).select("context").join(bounded_broadcast(known), "context").groupBy("context").agg(F.count("*").alias("_all"), F.max("_known").alias("_known"))
    return staged(every.where(F.col("_known") >= least_known * F.col("_all")).select("context"), "identifier-contexts")


def _candidates(rows: DataFrame, least_known: float) -> DataFrame:
    """The tokens that can be identifiers, with their patterns.

    These are all tokens between two words that mostly stand around known values (see :func:`_contexts`),
    whatever they look like, and all that resemble a fixed format.  The latter also
    have patterns of one word and their shape.
    """
    marked = F.col("word").rlike(f"[{_MARKS}]")
    likely = F.col("word").rlike(rf"[{_MARKS}]|{LIKELY}")
    contexts = _contexts(rows, least_known).withColumn("_shared", F.lit(True))
    tokens = _tokens(rows).join(bounded_broadcast(contexts), "context", "left").where(F.col("_shared") | likely)
    tokens = tokens.withColumn("value", F.rtrim(F.translate("word", _MARKS, _PLAIN), F.lit(".-"))).where("value != ''")
    shape = F.regexp_replace(F.regexp_replace("value", "[0-9]++", "9"), "[A-Za-z]++", "a")
    shaped = F.array("context", F.xxhash64("before", shape, F.lit("<")), F.xxhash64(shape, "after", F.lit(">")))
    patterns = F.when(likely, shaped).otherwise(F.array("context")).alias("patterns")
    return staged(tokens.select("_row", "at", "value", marked.alias("known"), patterns), "identifier-candidates")


def _discovered(candidates: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """Values of ``candidates`` (``value, patterns, known``) that are known somewhere or that confident patterns find."""
    edges = staged(
        candidates.select("value", "known", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .agg(F.max(F.col("known").cast("double")).alias("seed")),
        "pattern-instances",
    )
    scored = edges.withColumn("score", F.col("seed"))
    for _ in range(rounds):
        good = scored.groupBy("pattern").agg(F.avg("score").alias("_good"), F.count("*").alias("_n")).where(F.col("_n") >= support)
        values = edges.join(good, "pattern").groupBy("value").agg(F.max("_good").alias("_best"))
        scored = staged(
            edges.join(values, "value", "left").withColumn("score", F.greatest("seed", F.coalesce("_best", F.lit(0.0)))).drop("_best"),
            "pattern-scores",
        )
    best = scored.groupBy("value").agg(F.max("seed").alias("_seed"), F.max("score").alias("_score"))
    return best.where((F.col("_seed") == 1) | (F.col("_score") >= confidence)).select("value")


def find_personal_data(
    docs: DataFrame, rounds: int = 3, confidence: float = 0.8, support: int = 5, least_known: float = 0.2
) -> DataFrame:
    """The columns of ``docs`` without ``text``, with ``base`` and ``extra``: arrays of ``start, kind, end, value``.

    ``base`` has the fixed formats, which may overlap between kinds; ``extra`` the
    discovered identifiers, and known ones where no format fits, which overlap none of them.  A pattern counts once it
    has ``support`` different instances, and two words around known values make one if
    ``least_known`` of what they surround is known at first.  A null text has neither.
    """
    text = F.coalesce("text", F.lit(""))
    found = [_checked(matches(text, pattern, kind), check) for kind, (_, pattern, check) in enumerate(FORMATS)]
    others = [c for c in docs.columns if c not in ("text", "base", "extra")]
    rows = docs.select(*others, text.alias("_text"), F.concat(*found).alias("base"))
    rows = staged(
        rows.select(*others, "base", _marked(F.col("_text"), F.col("base")).alias("_marked"), F.monotonically_increasing_id().alias("_row")),
        "personal-data",
    )
    candidates = _candidates(rows, least_known)
    new = _discovered(candidates, rounds, confidence, support)
    places = staged(
        candidates.where("not known").join(new, "value").groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("_places")),
        "identifier-places",
    )
    # Only texts with a discovered identifier are split again, to turn token numbers into positions.
    lengths = F.transform(
        F.arrays_zip(F.split("_marked", _BETWEEN, -1).alias("word"), F.regexp_extract_all("_marked", F.lit(_BETWEEN), 0).alias("gap")),
        lambda piece: F.length(piece["word"]) + F.coalesce(F.length(piece["gap"]), F.lit(0)),
    )
    placed = rows.join(places, "_row", "left").withColumn("_lengths", F.when(F.col("_places").isNotNull(), lengths))

    def span(place: Column) -> Column:
        start = F.aggregate(F.slice("_lengths", 1, place["at"]), F.lit(0), lambda so_far, length: so_far + length)
        return F.struct(
            start.alias("start"), F.lit(len(FORMATS)).alias("kind"), (start + F.length(place["value"])).alias("end"), place["value"].alias("value")
        )

    nothing = F.array().cast(rows.schema["base"].dataType)
    return placed.select(*others, "base", F.coalesce(F.transform("_places", span), nothing).alias("extra"))


def documents_with_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    names = (*(name for name, _, _ in FORMATS), FOUND)
    counts = [_number_of(kind).alias(f"n_{name}") for kind, (name, _, _) in enumerate(FORMATS)]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_listed(F.col("base"), names), 256).alias("base_sha256"),
        _listed(F.concat("base", "extra"), names).alias("spans"),
    )
