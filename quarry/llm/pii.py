"""Find personal data in texts, also where it is disguised, at its place in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by form.
Then a chain of transducers rewrites the text: look-alike characters become the
plain ones, ``(at)`` and ``dot`` become ``@`` and ``.``, spelled digits become
figures. Each step records how its output positions map to its input, so what
is found in the rewritten text can be marked in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.rows import column
from quarry.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def _emails(text: str) -> Iterator[Span]:
    # Found from the @ outwards: the name before it is the longest run of its
    # characters that no earlier address has taken.
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _ips(text: str) -> Iterator[Span]:
    for m in _IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _cards(text: str) -> Iterator[Span]:
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield m.span()


def _phones(text: str) -> Iterator[Span]:
    for m in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": _emails, "ip": _ips, "card": _cards, "phone": _phones}
_HAS_DIGITS = re.compile("[0-9]")


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Spans of each kind as they stand in ``text``, leftmost first, end exclusive."""
    found = {"email": list(_emails(text)) if "@" in text else []}
    digits = _HAS_DIGITS.search(text) is not None
    for kind in KINDS[1:]:
        found[kind] = list(FINDERS[kind](text)) if digits else []
    return found


#: Characters that look like the plain ones beside them.
LOOK_ALIKES = {
    "а": "a", "с": "c", "е": "e", "о": "o", "р": "p", "х": "x", "у": "y", "і": "i", "ј": "j",
    "ѕ": "s", "һ": "h", "ԁ": "d", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "С": "C", "Е": "E",
    "Н": "H", "І": "I", "К": "K", "М": "M", "О": "O", "Р": "P", "Т": "T", "Х": "X", "α": "a",
    "ο": "o", "ν": "v", "ρ": "p", "ι": "i", "Ο": "O", "Α": "A", "Ι": "I", "‐": "-", "‑": "-",
    "–": "-", "—": "-", "−": "-", "․": ".", "。": ".", "・": ".", "\u00a0": " ", "\u2009": " ",
    "\u202f": " ",
}
_ZERO_WIDTH = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]+")


class _Folding(dict):
    """Maps a character to one plain character, by the table above or by its Unicode form."""

    def __missing__(self, code: int) -> int:
        char = chr(code)
        plain = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
        if char.isdigit() and not plain.isascii():
            plain = str(unicodedata.digit(char))
        self[code] = ord(plain) if len(plain) == 1 and plain.isascii() else code
        return self[code]


_FOLDING = _Folding({i: i for i in range(128)})

DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
    "six": "6", "seven": "7", "eight": "8", "nine": "9",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4", "fünf": "5", "sechs": "6",
    "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4", "cinq": "5", "sept": "7",
    "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4", "cinco": "5", "seis": "6",
    "siete": "7", "ocho": "8", "nueve": "9",
}
_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_FIGURE = rf"(?:{_WORD}|[0-9]++)(?![^\W_])"
#: At least three figures in a row; a dot word may stand between.
_FIGURES = re.compile(
    rf"(?<![^\W_]){_FIGURE}(?:[ .,()-]{{1,3}}(?:(?:dot|point|punkt|punto)[ ]+)?{_FIGURE}){{2,}}+",
    re.IGNORECASE)
_FIGURE_OR_GAP = re.compile(
    rf"({_WORD})|[ ]+(?:dot|point|punkt|punto)[ ]+"
    rf"|(?<=[a-zéü])[ ,]+(?={_FIGURE})|(?<=[0-9])[ ,]+(?=(?:{_WORD}))", re.IGNORECASE)
_AT = (r"(?:[ ]*[(\[{<][ ]*(?:at|@|arroba)[ ]*[)\]}>][ ]*"
       r"|[ ]+(?:at|arroba)[ ]+|[ ]+@[ ]*|[ ]*@[ ]+)")
_DOT = (r"(?:[ ]*[(\[{<][ ]*(?:dot|\.|punkt|punto|point)[ ]*[)\]}>][ ]*"
        r"|[ ]+(?:dot|punkt|punto|point)[ ]+)")
_NAME = r"[A-Za-z0-9_%+-]++"
_HOST = r"[A-Za-z0-9-]++"
_DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9._%+-]){_NAME}(?:(?:\.|{_DOT}){_NAME}){{0,8}}({_AT}|@)"
    rf"{_HOST}((?:(?:\.|{_DOT}){_HOST}){{1,8}})", re.IGNORECASE)
_DOT_IN_NUMBER = re.compile(rf"(?<=[0-9]){_DOT}(?=[0-9])", re.IGNORECASE)
_AT_OR_DOT = re.compile(rf"({_AT})|{_DOT}", re.IGNORECASE)
_HINT = re.compile(
    rf"[^\x00-ɏ]|[(\[{{<][ ]*(?:at|dot|@|\.|arroba|punkt|punto|point)[ ]*[)\]}}>]"
    rf"|[ ](?:dot|punkt|punto|point)[ ]|[ ]@|@[ ]", re.IGNORECASE)


class Rewritten:
    """A text after some replacements, with the way back to the source.

    ``_out`` and ``_src`` hold where each replaced stretch ends in both texts;
    between them the texts run in step.
    """

    def __init__(self, text: str):
        self.text, self._steps = text, []

    def translate(self, table: dict) -> None:
        """Replace single characters by single characters; positions stay."""
        self.text = self.text.translate(table)

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace stretches (start, end, new text), in order and apart from each other."""
        if not edits:
            return
        parts, starts, sources, last, shift = [], [0], [(0, 0)], 0, 0
        for start, end, new in edits:
            parts += [self.text[last:start], new]
            starts += [start + shift, start + shift + len(new)]
            sources += [(start, end), (end, 0)]
            last, shift = end, shift + len(new) - (end - start)
        self.text = "".join(parts) + self.text[last:]
        self._steps.append((starts, sources))

    def source(self, span: Span) -> Span:
        """Where a span of the rewritten text lies in the source."""
        first, last = span[0], span[1] - 1
        end = last + 1
        for starts, sources in reversed(self._steps):
            i, j = bisect_right(starts, first) - 1, bisect_right(starts, last) - 1
            begin, stop = sources[i]
            first = begin if stop else begin + first - starts[i]
            begin, stop = sources[j]
            end = stop if stop else begin + last - starts[j] + 1
            last = end - 1
        return first, end


def _contact_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for m in _DISGUISED.finditer(text):
        # A bare "at" between words is common; it needs a spelled dot beside it.
        if re.fullmatch(r"[ ]+(?:at|arroba)[ ]+", m[1], re.IGNORECASE) and \
                not re.search(_DOT, m[2], re.IGNORECASE):
            continue
        edits += [(m.start() + x.start(), m.start() + x.end(), "@" if x[1] else ".")
                  for x in _AT_OR_DOT.finditer(m[0])]
    return edits


def _digit_edits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for m in _FIGURES.finditer(text):
        found = list(_FIGURE_OR_GAP.finditer(text, m.start(), m.end()))
        for x in found if any(x[1] for x in found) else ():
            new = DIGIT_WORDS[x[1].lower()] if x[1] else "" if x[0].strip(" ,") == "" else "."
            edits.append((*x.span(), new))
    return edits


_ANY_DIGIT_WORD = re.compile(rf"\b(?:{_WORD})[ ,.-]+(?:{_WORD}|[0-9])", re.IGNORECASE)


def find_personal_data(text: str) -> dict[str, list[Span]]:
    """Spans of each kind: those in plain sight, then disguised ones that overlap none of them."""
    found = plain_spans(text)
    hidden = _HINT.search(text)
    spelled = _ANY_DIGIT_WORD.search(text)
    if not hidden and not spelled:
        return found
    clear = Rewritten(text)
    clear.translate(_FOLDING)
    clear.replace([(*m.span(), "") for m in _ZERO_WIDTH.finditer(clear.text)])
    clear.replace(_contact_edits(clear.text))
    clear.replace(_digit_edits(clear.text))
    clear.replace([(*m.span(), ".") for m in _DOT_IN_NUMBER.finditer(clear.text)])
    if clear.text == text:
        return found
    taken = sorted(s for spans in found.values() for s in spans)
    starts = [s for s, _ in taken]
    for kind, spans in plain_spans(clear.text).items():
        for span in map(clear.source, spans):
            i = bisect_right(starts, span[1] - 1) - 1
            if i < 0 or taken[i][1] <= span[0]:
                found[kind].append(span)
    return found


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("disguised", T.BooleanType())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                      ("disguised", pa.bool_())])
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = find_personal_data(text)
            plain = plain_spans(text) if any(found.values()) else {}
            rows.append([
                {"kind": kind, "start": start, "end": end,
                 "disguised": (start, end) not in plain[kind]}
                for kind in KINDS for start, end in sorted(found[kind])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rows, pa.list_(span))], names=["id", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column of every row and ``spans``: an array of kind, start, end, disguised.

    Positions count characters of the source, end exclusive. Spans are
    ordered by kind (e-mail, IP, card, phone) and start. A null or empty text
    has none. Each row is scanned on its own, so equal rows agree.
    """
    picked = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    out = T.StructType([picked.schema["id"], T.StructField("spans", SPANS)])
    return picked.mapInArrow(_scan, out).withColumnRenamed("id", id_col)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of plain finds by kind and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data(docs)
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def listed(spans):
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
