"""Personal data in texts: known forms by pattern, unseen ones by their context.

E-mail addresses, IP addresses, card numbers and phone numbers of a standard
form are found by regular expressions and checked. They are the seeds of a
bootstrapped extraction: the two words before a seed are a lexical pattern, and
patterns and the identifier-like strings that follow them form a graph. Scores
pass back and forth on it: a pattern is trusted by the share of identifiers of
one kind among what follows it, a string by its most trusted pattern. Strings
after highly trusted patterns are identifiers too, such as phone numbers without
a country code or card numbers with a slip. All steps are DataFrame operations.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattspark.llm.staging import written

#: The kinds, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and the looks behind keep every search linear in the text: a run of
# characters is tried once, from its start or from where the last match ended.
_FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Strings that may be an identifier: 7 or more digits with separators, or an address with a spelled-out at sign.
_LIKELY = r"(?<![A-Za-z0-9.+=\"'_-])(?:[0-9(][0-9 ().-]{5,}[0-9]|[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)(?![A-Za-z0-9])"
#: Rounds of scoring, trust from which a pattern discovers identifiers, and different seeds that it needs.
ROUNDS, TRUST, SEEDS = 3, 0.8, 5
_SPAN = "array<struct<start:bigint,rank:int,end:bigint,kind:string,value:string>>"


def _matches(text: Column, form: str, kind: str) -> Column:
    """All leftmost non-overlapping matches as spans of code points."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    pieces = F.arrays_zip(F.split(text, form, -1).alias("gap"), found.alias("value"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind) if kind else -1).alias("rank"), end.alias("end"), F.lit(kind).cast("string").alias("kind"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    zero = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPAN).alias("spans"))
    spans = F.aggregate(F.filter(pieces, lambda x: x["value"].isNotNull()), zero, add, lambda done: done["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPAN))


def _luhn(digits: Column) -> Column:
    """Whether the check sum of a number holds."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(F.reverse(digits), k, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, span: Column) -> Column:
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _context(text: Column, start: Column) -> Column:
    """The two words before a position in lower case; empty without two."""
    before = F.substring(text, F.greatest(F.lit(1), start - 59).cast("int"), F.least(F.lit(60), start).cast("int"))
    words = F.regexp_extract(before, r"(\p{L}+[^\p{L}0-9]+\p{L}+)[^\p{L}0-9]*$", 1)
    return F.lower(F.regexp_replace(words, r"[^\p{L}]+", " "))


def _trusted(links: DataFrame) -> DataFrame:
    """Patterns with the kind they announce, from ``links`` (context, value, kind or null)."""
    links = links.where("context <> ''").distinct()
    sizes = links.groupBy("context").agg(F.countDistinct("value").alias("values"))
    seeds = links.where("kind is not null").select("context", "value", "kind", F.lit(1.0).alias("score"))
    known = seeds.groupBy("context", "kind").agg(F.count("*").alias("seeds"))
    unseen, scored = links.where("kind is null").select("context", "value"), seeds
    for k in range(ROUNDS):
        patterns = (
            scored.groupBy("context", "kind").agg(F.sum("score").alias("score"))
            .join(sizes, "context").select("context", "kind", (F.col("score") / (F.col("values") + 1)).alias("trust"))
        )
        if k < ROUNDS - 1:
            best = unseen.join(patterns, "context").groupBy("value", "kind").agg(F.max("trust").alias("score"))
            scored = seeds.unionByName(unseen.join(best, "value"))
    return (
        patterns.join(known, ["context", "kind"]).where((F.col("trust") >= TRUST) & (F.col("seeds") >= SEEDS))
        .groupBy("context").agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add base_spans and spans to ``docs`` (text): arrays of (start, rank, end, kind, value) in
    order of start and kind, in code points with the end exclusive.

    ``base_spans`` holds the standard forms, ``spans`` also what context reveals. A
    null or empty text has none. Rows are treated each for itself, so repeated
    rows and ids are fine; columns of these names are replaced. The documents
    are written once with their findings, and only findings take part in joins."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("base_spans", "spans")
    guards = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][ -]?[0-9]"), "phone": text.contains("+")}
    none = F.array().cast(_SPAN)
    valid = {k: F.filter(_matches(text, _FORMS[k], k), partial(_valid, k)) for k in KINDS}
    found = docs.withColumns({f"_{k}": F.when(guards[k], valid[k]).otherwise(none) for k in KINDS})
    found = found.withColumn("_likely", F.when(text.rlike(r"[0-9][0-9 ().-]{5}|[\[(]at[\])]"), _matches(text, _LIKELY, None)).otherwise(none))
    found = found.withColumn("base_spans", F.array_sort(F.flatten(F.array(*(f"_{k}" for k in KINDS)))))
    new = F.filter("_likely", lambda x: (F.length(F.regexp_replace(x["value"], "[^0-9]", "")).between(7, 19) | x["value"].contains("at")) & ~F.exists("base_spans", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"])))
    found = found.withColumn("_new", new)
    links = F.transform(F.concat("base_spans", "_new"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"), x["value"].alias("value"), _context(text, x["start"]).alias("context")))
    staged = written(found.withColumn("_links", links).withColumn("_row", F.monotonically_increasing_id()).drop("_likely", "_new", *(f"_{k}" for k in KINDS)), "personal-data")
    links = written(staged.select("_row", F.inline("_links")), "personal-data-contexts")
    patterns = _trusted(links.select("context", "value", "kind"))
    ranks = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    extra = (
        links.where("kind is null").drop("kind").join(patterns, "context")
        .groupBy("_row").agg(F.collect_list(F.struct("start", ranks.alias("rank"), "end", "kind", "value")).alias("_extra"))
    )
    return (
        staged.drop("_links").join(extra, "_row", "left")
        .withColumn("spans", F.array_sort(F.concat("base_spans", F.coalesce(F.col("_extra").cast(_SPAN), none))))
        .drop("_row", "_extra")
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in ``[email]``; overlapping spans become one."""
    def add(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["upto"] + 1).cast("int"), (span["start"] - done["upto"]).cast("int"))
        clear = span["start"] >= done["upto"]
        return F.struct(F.greatest(done["upto"], span["end"]).alias("upto"), F.when(clear, F.concat(done["text"], gap, F.lit("["), span["kind"], F.lit("]"))).otherwise(done["text"]).alias("text"))

    zero = F.struct(F.lit(0).cast("long").alias("upto"), F.lit("").alias("text"))
    whole = F.aggregate(spans, zero, add, lambda done: F.concat(done["text"], F.substring(text, (done["upto"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
