"""Finding and masking personal data, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. Masking them is
not enough where a word keeps appearing next to one of them: whoever reads "Marlow" in a masked text can
tell the address from other texts. How much a word ``t`` reveals of a value ``v`` is measured over the
whole corpus as their pointwise mutual information in relation to the information content of ``v``:

    disclosure(t, v) = log(n(t, v) * N / (n(t) * n(v))) / log(N / n(v))

It is 1 for a word found only beside the value and 0 for one that has nothing to do with it. All four counts
are of different surroundings, so that a text copied a thousand times is one piece of evidence. In every text
that holds the value, words that reach ``GENERALISE`` are replaced by a placeholder wherever they stand, from
``REMOVE`` on they are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.common import read, row_key, stored

GENERALISE = 0.8
REMOVE = 0.95
#: Different surroundings in which a word and a value must appear together to count as evidence.
MIN_SUPPORT = 3
#: Characters on either side of a value that are its surroundings.
REACH = 60
#: Words on either side of a word that are its surroundings, about as far as ``REACH``.
REACH_WORDS = 8
#: Tables of words up to this many rows are broadcast, larger ones are joined by shuffle.
BROADCAST_ROWS = 100_000

KINDS = ("email", "ip", "card", "phone")

# A run of the leading class is tried from its first character only (or from where the last match
# ended), and repeated groups never give back: both keep long runs linear without changing a match.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a match to be possible.
_HINTS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][0-9 -]{15}", "phone": "\\+[0-9]"}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_WORD = r"(?<=[^\p{L}])\p{L}{3,}+(?=[^\p{L}])"
_SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def _located(text: Column, pattern: str | Column, kind: str) -> Column:
    """Matches of ``pattern`` as (kind, start, end, value), in characters of ``text``."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda pair: pair["value"].isNotNull()), empty, add, lambda found: found["spans"])


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = F.when(place % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(f"^{_BYTE}(?:\\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """Personal data of one kind in ``text``, leftmost first and without overlaps."""
    found = F.filter(_located(text, _PATTERNS[kind], kind), lambda span: _is_valid(kind, span["value"]))
    return F.when(text.rlike(_HINTS[kind]), found).otherwise(F.array().cast(_SPAN))


def _neighbours(padded: Column, span: Column) -> Column:
    """Words within reach of a span, placed as in the unpadded text."""
    before = F.greatest(span["start"] - REACH, F.lit(0))
    left = F.substring(padded, before + 1, span["start"] - before + 1)
    right = F.substring(padded, span["end"] + 2, F.lit(REACH + 1))
    words = lambda part, shift: F.transform(
        _located(part, _WORD, "term"), lambda w: F.struct(F.lower(w["value"]).alias("term"), (w["start"] + shift).alias("start"), (w["end"] + shift).alias("end"))
    )
    return F.struct(span["value"].alias("value"), F.xxhash64(left, right).alias("surroundings"), F.concat(words(left, before - 1), words(right, span["end"])).alias("words"))


def found_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, key, spans, near) per row: base spans by kind and start, and the words around each."""
    text = F.coalesce("text", F.lit(""))
    spans = docs.select("doc_id", row_key().alias("key"), text.alias("text"), F.concat(*[base_spans(text, kind) for kind in KINDS]).alias("spans"))
    padded = F.concat(F.lit(" "), "text", F.lit(" "))
    return spans.select("doc_id", "key", "spans", F.transform("spans", lambda span: _neighbours(padded, span)).alias("near"))


def _small(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if it is counted to be small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _word_surroundings(docs: DataFrame) -> DataFrame:
    """(term, surroundings) for every word of every text."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}+"), F.lit(0))
    around = lambda word, at: F.xxhash64(F.slice("words", F.greatest(at + 1 - REACH_WORDS, F.lit(1)), F.least(at, F.lit(REACH_WORDS)) + REACH_WORDS + 1))
    placed = F.transform("words", lambda word, at: F.struct(word.alias("term"), around(word, at).alias("surroundings")))
    return docs.select(words.alias("words")).select(F.explode(placed).alias("w")).select("w.*")


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame | None:
    """(value, term, disclosure) of the words that give a value away, or None if there are none."""
    near = found.select(F.explode("near").alias("n")).select("n.value", "n.surroundings", F.explode(F.array_distinct(F.transform("n.words", lambda w: w["term"]))).alias("term"))
    together = near.distinct().groupBy("value", "term").agg(F.count("*").alias("n_both")).where(F.col("n_both") >= MIN_SUPPORT)
    together = stored(together)
    if together.isEmpty():
        return None
    values = found.select(F.explode("near").alias("n")).select("n.value", "n.surroundings").distinct().groupBy("value").agg(F.count("*").alias("n_value"))
    terms = _small(stored(together.select("term").distinct()))
    n_term = _word_surroundings(docs).join(terms, "term", "left_semi").groupBy("term").agg(F.approx_count_distinct("surroundings").alias("n_term"))
    # Every word has surroundings of its own, which overlap with those of its neighbours.
    n_places = _word_surroundings(docs).agg(F.approx_count_distinct("surroundings")).first()[0]
    n_all = max(n_places / (2 * REACH_WORDS + 1), 2.0)
    information = F.log(n_all / F.least(F.col("n_value"), F.lit(n_all / 2)))
    mutual = F.log(F.col("n_both") * n_all / (F.greatest("n_term", "n_both") * F.col("n_value")))
    scored = together.join(n_term, "term").join(values, "value").select("value", "term", (mutual / information).alias("disclosure"))
    scored = stored(scored.where(F.col("disclosure") >= GENERALISE))
    return None if scored.isEmpty() else scored


def _any_of(terms: Column) -> Column:
    """A pattern for whole words that are one of ``terms`` in any case; null without terms."""
    # The lower case of a dotted capital I has a second character, which the capital itself has not.
    words = F.transform(terms, lambda term: F.replace(term, F.lit("i\u0307"), F.lit("i\u0307?")))
    return F.when(F.size(terms) > 0, F.concat(F.lit(r"(?iu)(?<=[^\p{L}])(?:"), F.array_join(words, "|"), F.lit(r")(?=[^\p{L}])")))


def term_spans(docs: DataFrame, found: DataFrame) -> DataFrame | None:
    """(key, terms) for the rows with disclosing words: where they stand and which kind of span they are.

    A word that gives a value away does so anywhere in a text that holds the value.
    """
    disclosing = disclosing_terms(docs, found)
    if disclosing is None:
        return None
    held = found.select("key", F.explode(F.array_distinct(F.transform("spans", lambda span: span["value"]))).alias("value"))
    told = held.join(_small(disclosing), "value").groupBy("key", "term").agg((F.max("disclosure") >= REMOVE).alias("removed"))
    told = told.groupBy("key").agg(*[F.collect_set(F.when(F.col("removed") == removed, F.col("term"))).alias(kind) for kind, removed in (("removed_term", True), ("term", False))])
    texts = docs.select(row_key().alias("key"), F.concat(F.lit(" "), "text", F.lit(" ")).alias("padded")).join(told, "key").dropDuplicates(["key"])
    none = F.array().cast(_SPAN)
    placed = F.concat(*[F.coalesce(_located(F.col("padded"), _any_of(F.col(kind)), kind), none) for kind in ("removed_term", "term")])
    unpadded = lambda s: F.struct(s["kind"].alias("kind"), (s["start"] - 1).alias("start"), (s["end"] - 1).alias("end"), F.lower(s["value"]).alias("value"))
    return texts.select("key", F.array_sort(F.transform(placed, unpadded)).alias("terms")).where(F.size("terms") > 0)


def _written(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")


def _with_terms(rows: DataFrame, terms: DataFrame | None) -> DataFrame:
    none = F.array().cast(_SPAN)
    if terms is None:
        return rows.withColumn("terms", none)
    return rows.join(terms.withColumnRenamed("key", "_key"), F.col("key") == F.col("_key"), "left").drop("_key").withColumn("terms", F.coalesce("terms", none))


def span_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every row of ``docs`` (doc_id, text).

    A null text is an empty one. Repeated rows each get the full result. Columns other than doc_id and
    text are not read; an empty table gives an empty result.
    """
    slim = docs.select("doc_id", "text")
    found = stored(found_spans(slim))
    rows = _with_terms(found.select("doc_id", "key", "spans"), term_spans(slim, found))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return rows.select(
        "doc_id",
        *counts,
        F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
        _written(F.concat("spans", "terms")).alias("spans"),
        F.size("terms").cast("long").alias("n_terms"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "removed_term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), label)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(span["start"] < done["at"], done["out"]).otherwise(kept).alias("out"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(by_start, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def sanitised(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words masked in the text; other texts stay as they are."""
    slim = docs.select("doc_id", "text")
    found = stored(found_spans(slim).where(F.size("spans") > 0))
    terms = term_spans(slim, found)
    text = F.col("_row.text")
    rows = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("_row"), row_key().alias("key"))
    rows = rows.withColumn("spans", F.concat(*[base_spans(F.coalesce(text, F.lit("")), kind) for kind in KINDS]))
    masked = _with_terms(rows, terms).withColumn("spans", F.concat("spans", "terms"))
    masked = masked.withColumn("_text", F.when(F.size("spans") > 0, _masked(text, F.col("spans"))).otherwise(text))
    return masked.select(*[F.col("_text").alias(name) if name == "text" else F.col(f"_row.`{name}`") for name in docs.columns])


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return span_report(read(spark, folder, "documents"))
