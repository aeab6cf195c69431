"""Find credentials in texts by their form and by their randomness.

Three fixed forms (an assignment such as ``token = ...``, an access key, a
long hexadecimal string) are joined by an entropy scan: a window slides over
every candidate string, and the counts of its characters are updated by the
one that enters and the one that leaves. A string whose best window is random
enough for its character class is a secret, unless an allow-list entry covers
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import bind
from quarry.sources.tables import read_table

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}+"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+={0,2}"

#: Character classes, narrowest first: name, characters, least entropy in bits per character.
CLASSES = (
    ("hex", "0123456789abcdefABCDEF", 3.0),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=", 3.9),
)
WINDOW = 20
#: Random-looking strings that are no secrets: UUIDs, alphabets, placeholders and documented samples.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefghijkl|0123456789ab|example|placeholder|x{8}",
)

_SPANS = "array<struct<start:int,end:int,value:string>>"


def running_totals(numbers: Column) -> Column:
    """The sum of each element of an array and all before it.

    Each step adds the totals from twice as far back, so a long array takes
    few steps and none of them grows an array.
    """
    def add(totals: Column, step: Column) -> Column:
        back = F.pow(F.lit(2), step).cast("int")
        return F.transform(totals, lambda t, i: t + F.when(i >= back, totals[i - back]).otherwise(0))

    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    return F.aggregate(steps, numbers, add)


def find_spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first, as (start, end, value) in characters.

    Spark returns matched strings without positions, so each match is taken
    together with the gap before it, and the lengths add up to the positions.
    """
    gap_and_match = F.lit(rf"(?s)(.*?)({pattern}|\z)")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, gap_and_match, F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, gap_and_match, F.lit(2)).alias("value"))

    def place(parts: Column) -> Column:
        lengths = F.transform(
            parts, lambda p: F.char_length(p["gap"]) + F.char_length(p["value"]))
        return bind(running_totals(lengths), lambda ends: F.transform(parts, lambda p, i: F.struct(
            (ends[i] - F.char_length(p["value"])).alias("start"), ends[i].alias("end"),
            p["value"].alias("value"))))

    found = F.filter(bind(parts, place), lambda s: s["end"] > s["start"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_SPANS))


def window_entropy(value: Column, symbols: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of ``value``.

    With counts c that add up to w, the entropy is log2(w) - sum(c * log2(c)) / w,
    so a step of the window only changes the terms of two characters. A value
    shorter than the window counts as 0.
    """
    codes = F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)),
                        lambda c: F.position(c, F.lit(symbols)))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def slide(codes: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            entering = codes[i]
            leaving = F.when(i >= window, codes[i - window]).otherwise(F.lit(-1))
            counts = acc["counts"]
            c_in, c_out = counts[entering], F.when(i >= window, counts[leaving])
            change = (term(c_in + 1) - term(c_in)
                      + F.coalesce(term(c_out - 1) - term(c_out), F.lit(0.0)))
            total = acc["total"] + F.when(entering == leaving, 0.0).otherwise(change)
            moved = F.transform(counts, lambda c, k: c + (k == entering).cast("int")
                                - (k == leaving).cast("int"))
            bits = F.when(i >= window - 1, F.log2(F.lit(window)) - total / window).otherwise(0.0)
            return F.struct(moved.alias("counts"), total.alias("total"),
                            F.greatest(acc["best"], bits).alias("best"))

        start = F.struct(F.array_repeat(F.lit(0), len(symbols) + 1).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        steps = F.sequence(F.lit(0), F.size(codes) - 1)
        return F.aggregate(steps, start, step, lambda acc: acc["best"])

    return F.when(F.char_length(value) >= window, bind(codes, slide)).otherwise(0.0)


def is_random(value: Column) -> Column:
    """Whether ``value`` is random enough for the narrowest character class that holds it."""
    verdict = F.lit(False)
    for _, symbols, least in reversed(CLASSES):
        fits = F.translate(value, symbols, "") == ""
        verdict = F.when(fits, window_entropy(value, symbols) >= least).otherwise(verdict)
    for allowed in ALLOWED:
        verdict = verdict & ~value.rlike(allowed)
    return verdict


def secret_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind of secret in ``text``: ``assign``, ``access``, ``hex`` and ``entropy``.

    A null or empty text has none. An assignment counts with a value of eight
    characters or more. ``entropy`` spans may cover spans of the other kinds.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        find_spans(text, ASSIGN),
        lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 8)
    return {
        "assign": assigned,
        "access": find_spans(text, ACCESS),
        "hex": find_spans(text, HEX),
        "entropy": F.filter(find_spans(text, CANDIDATE), lambda s: is_random(s["value"])),
    }


def _labels(kind: str, rank: int, found: Column) -> Column:
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"),
        F.concat_ws(":", F.lit(kind), s["start"], s["end"]).alias("label")))


def _listed(spans: dict[str, Column]) -> Column:
    """All spans as ``kind:start:end``, by start and then by kind in the given order."""
    labels = [_labels(kind, rank, found) for rank, (kind, found) in enumerate(spans.items())]
    return F.array_join(F.transform(F.sort_array(F.concat(*labels)), lambda s: s["label"]), ",")


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``secrets``: spans (start, end, value) by kind.

    An input column of that name is replaced. An empty table stays empty.
    """
    found = secret_spans(F.col(text_col))
    return docs.withColumn("secrets", F.struct(*(v.alias(k) for k, v in found.items())))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed form and all spans by position."""
    docs = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    spans = {k: F.col("secrets")[k] for k in ("assign", "access", "hex", "entropy")}
    fixed = {k: spans[k] for k in ("assign", "access", "hex")}
    return docs.select(
        "doc_id", *(F.size(v).cast("long").alias(f"n_{k}") for k, v in fixed.items()),
        F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(spans).alias("spans"))
