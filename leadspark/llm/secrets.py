"""Find secrets in texts: known forms, and strings that look random.

Long strings of an encoding's characters go through three tests. Each compares the string
with what ordinary text of its length and characters would give: how evenly it uses the
alphabet (chi-squared), how often it changes between letters, capitals, digits and signs
(runs), and whether its digits keep together (serial correlation). The combined value says how
probable ordinary text would look as random. Short strings can't give small values, and each
class of encoding and length has its own limit, so that about the same small share of what is
found is ordinary, and keys of one encoding aren't lost among the many strings of another.

Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The known forms: name, pattern, the group whose length counts, and its least length.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]

#: Strings to test: characters of hexadecimal, base-32 and both base-64 alphabets.
ENCODED = r"[A-Za-z0-9+/_-]{20,}"

#: Expected share of ordinary strings among those found random.
FALSE_SHARE = 0.01

#: Encodings, of which the first that fits counts: characters, size of the alphabet, and for
#: ordinary strings of these characters the chance that two are equal and how often the kind of
#: character changes. Plain numbers come first, so that they aren't taken for hexadecimal.
ENCODINGS = [
    ("[0-9]+", 10, 0.1, 0.2),
    ("[0-9a-f]+", 16, 0.12, 0.2),
    ("[0-9A-F]+", 16, 0.12, 0.2),
    ("[a-z2-7]+", 32, 0.066, 0.1),
    ("[A-Z2-7]+", 32, 0.066, 0.1),
    ("[a-z0-9]+", 36, 0.066, 0.1),
    ("[A-Z0-9]+", 36, 0.066, 0.1),
    (".+", 64, 0.06, 0.27),
]

#: How much the digits of ordinary strings keep together.
TOGETHER = 0.6

#: Sum of the three tests' correlations, as measured on names and paths in source code.
CORRELATIONS = 0.52

SPANS = "array<struct<start: int, kind: int, end: int, rarity: int, encoding: int>>"


def _spans(text: Column, kind: int, pattern: str, group: int, least: int, tested: bool = False) -> Column:
    """All matches in order, as (start, kind, end, rarity, encoding), in characters; the last
    two are 0 and -1 unless ``tested``.

    The texts between the matches tell where they stand.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("before"), found.alias("match"), measured.alias("measured"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        end = start + F.length(pair["match"])
        rarity, encoding = (randomness(pair["match"]), _encoding(pair["match"])) if tested else (F.lit(0), F.lit(-1))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), rarity.alias("rarity"), encoding.alias("encoding"))
        spans = F.when(F.length(pair["measured"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    none = F.array().cast(SPANS)
    matched = F.slice(pairs, F.lit(1), F.size(found))
    listed = F.aggregate(matched, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.size(found) > 0, listed).otherwise(none)


def _below(z: Column) -> Column:
    """-100 times the decimal logarithm of the normal distribution's lower tail, rounded
    down; for z below -1 by its leading terms, 0 above."""
    square = z * z
    tail = square / 2 + F.log(-z * 2.5066282746) - F.log(1 - 1 / square + 3 / (square * square))
    return F.when(z < -2, F.floor(100 * tail / 2.302585093)).otherwise(0).cast("int")


def _encoding(string: Column) -> Column:
    """Position in ``ENCODINGS`` of the first that fits."""
    return F.coalesce(*(F.when(string.rlike(f"^{pattern}$"), i) for i, (pattern, *_) in enumerate(ENCODINGS)))


def randomness(string: Column) -> Column:
    """How improbable it is, as -100 log10, that ordinary text looks as random as this."""
    expected = F.array(*(F.struct(*(F.lit(float(x)).alias(n) for n, x in zip(["size", "same", "changes"], row))) for _, *row in ENCODINGS))
    return F.get(F.transform(F.array(F.get(expected, _encoding(string))), lambda e: _tested(string, e["size"], e["same"], e["changes"])), 0)


def _tested(string: Column, alphabet: Column, same: Column, changes: Column) -> Column:
    n = F.length(string).cast("double")
    squares = F.aggregate(F.array_distinct(F.split(string, "")), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(string, c, F.lit(""))), F.lit(2.0)))
    uneven = alphabet * squares / n - n
    ordinary = n * (alphabet * same - 1)
    by_use = (uneven - (alphabet - 1) - ordinary) / F.sqrt(2 * (alphabet - 1 + 2 * ordinary))
    runs = F.regexp_count(string, F.lit("[a-z]+|[A-Z]+|[0-9]+|[+/_-]+")).cast("double")
    by_changes = (changes * (n - 1) - (runs - 1)) / F.sqrt((n - 1) * changes * (1 - changes))
    digits = F.length(F.regexp_replace(string, "[^0-9]", "")).cast("double")
    blocks = F.regexp_count(string, F.lit("[0-9]+")).cast("double")
    share = digits / n
    # Neighbouring digits less their expected number, over the variance. A single digit has none to keep to.
    correlation = ((digits - blocks) / (n - 1) - share * share) / (share * (1 - share))
    by_digits = F.when((digits > 1) & (digits < n), (correlation - TOGETHER) * F.sqrt(n)).otherwise(F.lit(0.0))
    return _below((by_use + by_changes + by_digits) / (3 + 2 * CORRELATIONS) ** 0.5)


def _class(span: Column) -> Column:
    """A number for the encoding and the class of length."""
    length = F.floor(2 * F.log2((span["end"] - span["start"]).cast("double")))
    return (length * len(ENCODINGS) + span["encoding"]).cast("int")


def random_limits(docs: DataFrame, text_col: str = "text") -> dict[int, int]:
    """By class of encoding and length, the least randomness at which the expected share of ordinary
    strings among all found in ``docs`` is at most ``FALSE_SHARE``.

    Counts all strings of the corpus by class and value, which is a table of bounded size.
    """
    tested = F.explode(_spans(F.col(text_col), len(FORMS), ENCODED, 0, 20, True)).alias("s")
    counts = docs.select(tested).groupBy(_class(F.col("s")).alias("class"), F.col("s.rarity").alias("rarity")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy("class")
    reached = F.sum("n").over(whole.orderBy(F.desc("rarity")))
    kept = counts.select("class", "rarity", reached.alias("found"), F.sum("n").over(whole).alias("tested"))
    expected = F.col("tested") * F.pow(F.lit(10.0), -F.col("rarity") / 100)
    limits = kept.filter((F.col("rarity") > 0) & (expected <= FALSE_SHARE * F.col("found"))).groupBy("class").agg(F.min("rarity").alias("limit"))
    return {r["class"]: r.limit for r in limits.collect()}


def find_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: the secrets of every text as (``start``, ``kind``, ``end``, ``rarity``,
    ``encoding``), sorted, in characters. ``kind`` is a position in ``FORMS``, or
    ``len(FORMS)`` for strings that look random; these have a position in ``ENCODINGS``.

    Null and empty texts have none. Other columns and repeated rows stay as they are; an
    existing column ``out`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    limits = random_limits(docs, text_col)
    known = [_spans(text, kind, pattern, group, least) for kind, (_, pattern, group, least) in enumerate(FORMS)]
    found = F.array().cast(SPANS)
    if limits:
        by_class = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair))
        found = F.filter(_spans(text, len(FORMS), ENCODED, 0, 20, True), lambda s: s["rarity"] >= F.element_at(by_class, _class(s)))
    return docs.withColumn(out, F.array_sort(F.concat(*known, found)))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""

    def add(state: Column, span: Column) -> Column:
        between = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], between).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    done = F.aggregate(spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)
