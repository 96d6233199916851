"""Find credentials in text: known forms by pattern, unknown ones by entropy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VALUE = "[A-Za-z0-9+/_.=-]+"
# Kind: pattern, group whose length counts, and the least length.
KNOWN_FORMS = {
    "assign": (rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE})""", 3, 8),
    "access": ("AKIA[A-Z0-9]{12,}", 2, 16),
    "hex": ("[0-9a-f]{32,}", 2, 32),
}
WINDOW = 24
CANDIDATE = f"[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# Alphabet: pattern, and the bits a character that some window must exceed, which 95% of random
# strings of 24 characters do. The first alphabet that fits a string counts.
ALPHABETS = {
    "hexadecimal": ("^([0-9a-f]+|[0-9A-F]+)$", 3.1),
    "digits and letters of one case": ("^([0-9a-z]+|[0-9A-Z]+)=*$", 3.65),
    "mixed": ("", 4.0),
}
# High entropy without secrecy: UUIDs, file paths and dashed names, runs of the alphabet.
ALLOWED = (
    "(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    "^/?([A-Za-z]+[/_-])+[A-Za-z]*$",
    "(?i)abcdefghij|0123456789",
)


def _matches(text: Column, kind: str, order: int, pattern: str, group: int, shortest: int) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points, end exclusive.

    Each extracted piece starts where the last one ended and holds the text before the match
    and the match, so their lengths add up to positions.
    """
    pieces = lambda g: F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(g))
    found = F.arrays_zip(pieces(1).alias("before"), pieces(2).alias("match"), pieces(group).alias("value"))
    span_type = "array<struct<start:int,order:int,end:int,kind:string,match:string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(span_type).alias("spans"))

    def step(acc: Column, piece: Column) -> Column:
        begin = acc["at"] + F.char_length(piece["before"])
        end = begin + F.char_length(piece["match"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.when(F.char_length(piece["value"]) >= shortest,
                                                F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return (F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda acc: acc["spans"]))
            .otherwise(F.array().cast(span_type)))


def _highest_entropy(string: Column) -> Column:
    """Largest Shannon entropy, in bits a character, of any window of the string.

    The entropy of a window with counts c is log2(W) - sum(c log2 c) / W. Moving it by one
    character changes two counts, so only their terms are replaced.
    """
    chars = F.split(string, "")
    term = lambda c: F.when(c > 0, c * F.log2(c)).otherwise(0.0)

    def step(acc: Column, i: Column) -> Column:
        inner = F.slice(acc["chars"], F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))
        count = lambda char: F.size(F.filter(inner, lambda x: x == char))
        entering = count(F.get(acc["chars"], i - 1))
        leaving = count(F.get(acc["chars"], i - WINDOW - 1))
        total = (acc["total"] + term(entering + 1) - term(entering)
                 - F.when(i > WINDOW, term(leaving + 1) - term(leaving)).otherwise(0.0))
        bits = F.when(i >= WINDOW, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(0.0)
        return F.struct(acc["chars"].alias("chars"), total.alias("total"), F.greatest(acc["best"], bits).alias("best"))

    start = F.struct(chars.alias("chars"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(string)), start, step, lambda acc: acc["best"])


def _random_looking(span: Column, allowed: tuple[str, ...]) -> Column:
    string = span["match"]
    listed = F.lit(False)
    for pattern in allowed:
        listed = listed | string.rlike(pattern)
    least = F.coalesce(*[F.when(string.rlike(pattern), bits) for pattern, bits in ALPHABETS.values()])
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    return F.when(mixed & ~listed, _highest_entropy(string) > least).otherwise(False)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Spans of likely credentials in each text: ``(id, spans)``, one row per input row.

    ``spans`` is an array of (start, end, kind) by start, then kind: ``assign`` (a value given
    to a password-like name), ``access`` (an access key id), ``hex`` (long lower-case
    hexadecimal) and ``entropy``: other strings of 24 or more characters with digits and
    letters, one window of which has the entropy of a random string of its alphabet. Strings that match one
    of the ``allowed`` patterns are no entropy spans, nor are those that overlap another span.
    Positions count code points, end exclusive. A null or empty text has no spans.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    known = F.concat(*[_matches(text, kind, order, *form) for order, (kind, form) in enumerate(KNOWN_FORMS.items())])
    found = rows.select("id", known.alias("known"),
                        _matches(text, "entropy", len(KNOWN_FORMS), CANDIDATE, 2, WINDOW).alias("strings"))
    fresh = lambda span: ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    extra = F.filter("strings", lambda span: F.when(fresh(span), _random_looking(span, allowed)).otherwise(False))
    spans = F.transform(F.sort_array(F.concat("known", extra)), lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.select(F.col("id").alias(id_col), spans.alias("spans"))


def secret_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of each known form, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    written_out = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KNOWN_FORMS],
                        F.sha2(written_out(known), 256).alias("base_sha256"), written_out(F.col("spans")).alias("spans"))
