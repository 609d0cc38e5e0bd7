"""Find secrets in texts: known forms, and strings that are too random to be words.

Known forms are assignments to names like ``password``, access key ids and
long hexadecimal strings. Beyond these, every long unbroken string with
digits in it is a candidate: a window slides over it, the Shannon entropy of
the characters in the window is kept up to date from their counts as one
character enters and one leaves, and the string is a secret if some window
reaches the limit of its character class. Strings of well-known harmless
forms (UUIDs, placeholders) are suppressed. So are the plain words and numbers
that paths, addresses and compound names consist of: the window slides over
what is left without them. ``/2023/05/some-title`` is harmless, a key behind a
prefix is not.

Spans count code points; the end is exclusive. A null text counts as empty;
repeated rows are scanned alike; an empty table gives an empty result;
further columns are carried along by :func:`redact`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlab.llm.patterns import let

#: Put around matches while they are located. Texts that hold these private-use characters get another one of the same length first.
_BEGIN, _BODY, _END, _SPARE = "", "", "", ""


@dataclass(frozen=True)
class Form:
    """A known form of secret: what leads to it, the secret itself, and its least length."""

    kind: str
    lead: str
    body: str
    least: int


FORMS = (
    Form("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 8),
    Form("access", r"AKIA", r"[A-Z0-9]{12,}", 12),
    Form("hex", r"", r"[0-9a-f]{32,}", 32),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings over one alphabet, and the entropy in bits that a window of a secret reaches."""

    name: str
    alphabet: str
    limit: float


#: Classes from narrow to wide; a string belongs to the first that holds all its characters.
CLASSES = (
    CharacterClass("hex", "0123456789abcdefABCDEF", 3.0),
    CharacterClass("base64", "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-", 3.6),
)
#: Characters in a sliding window; shorter strings are no candidates.
ENTROPY_WINDOW = 20
#: Long strings with a letter and a digit, the candidates of the entropy scan.
CANDIDATE = Form(
    "entropy",
    r"",
    rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{{{ENTROPY_WINDOW},}}+",
    ENTROPY_WINDOW,
)
#: Harmless strings that look random, or are made up to stand for a secret.
ALLOWED = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?i).*(?:example|sample|placeholder|changeme|dummy|xxxx).*",
    r"[A-Za-z]+[/_=-]*[0-9]{1,4}",
)
#: Parts of paths and compound names that say nothing about the rest: plain or capitalised words, also joined ones, with or without a number.
PLAIN_PARTS = (
    r"(?<![A-Za-z0-9])(?:[0-9]{0,4}(?:[A-Z]?[a-z]{1,19}(?:[A-Z][a-z]{2,19})*|[A-Z]{2,19})[0-9]{0,4}|[0-9]{1,14})(?![A-Za-z0-9])[/_=+-]*"
)


def _located(text: Column, form: Form) -> Column:
    """Matches of a form, leftmost first and without overlap: array of (start, end, kind, body)."""
    free = F.translate(text, _BEGIN + _BODY + _END, _SPARE * 3)
    marked = F.regexp_replace(free, f"({form.lead})({form.body})", f"{_BEGIN}$1{_BODY}$2{_END}")

    def spans(parts: Column) -> Column:
        def step(a: Column, part: Column) -> Column:
            body, end = F.instr(part, _BODY), F.instr(part, _END)
            span = F.struct(
                a["at"].alias("start"),
                (a["at"] + end - 2).alias("end"),
                F.lit(form.kind).alias("kind"),
                F.substring(part, body + 1, end - body - 1).alias("body"),
            )
            found = F.when(end - body - 1 >= form.least, F.concat(a["found"], F.array(span))).otherwise(a["found"])
            return F.struct((a["at"] + F.length(part) - 2).alias("at"), found.alias("found"))

        none = F.array().cast("array<struct<start:int,end:int,kind:string,body:string>>")
        start = F.struct(F.length(parts[0]).alias("at"), none.alias("found"))
        return F.aggregate(F.slice(parts, 2, F.size(parts)), start, step, lambda a: a["found"])

    found = let(F.split(marked, _BEGIN, -1), spans)
    return F.when(text.rlike(form.lead + form.body), found).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,body:string>>"))


def highest_entropy(body: Column, alphabet: str, window: int = ENTROPY_WINDOW) -> Column:
    """Largest Shannon entropy, in bits, of any window of the string.

    With n characters in the window and counts c, the entropy is
    log2(n) - sum(c log2 c) / n. A step changes two counts, and so two terms.
    """
    terms = F.array(F.lit(0.0), *(F.lit(c) * F.log2(F.lit(float(c))) for c in range(1, window + 2)))
    place = lambda i: F.instr(F.lit(alphabet), F.substring(body, i, F.lit(1)))

    def changed(a: Column, at: Column, by: int) -> Column:
        """Counts and sum after a character at place ``at`` of the alphabet came (1) or went (-1)."""
        count = F.get(a["counts"], at - 1)
        return F.struct(
            F.transform(a["counts"], lambda c, k: F.when(k == at - 1, c + by).otherwise(c)).alias("counts"),
            (a["sum"] + F.get(terms, count + by) - F.get(terms, count)).alias("sum"),
            a["least"].alias("least"),
        )

    def step(a: Column, i: Column) -> Column:
        full = let(changed(a, place(i), 1), lambda b: F.when(i > window, changed(b, place(i - window), -1)).otherwise(b))
        return let(full, lambda b: F.struct(b["counts"], b["sum"], F.when(i >= window, F.least(b["least"], b["sum"])).otherwise(b["least"]).alias("least")))

    empty = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
    return F.aggregate(F.sequence(F.lit(1), F.length(body)), empty, step, lambda a: F.log2(F.lit(float(window))) - a["least"] / window)


def _is_random(body: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | body.rlike(f"^(?:{pattern})$")

    def high(part: Column) -> Column:
        out = F.when(allowed | (F.length(part) < ENTROPY_WINDOW), F.lit(False))
        for c in CLASSES:
            out = out.when(F.translate(part, c.alphabet, "") == "", highest_entropy(part, c.alphabet) >= c.limit)
        return out.otherwise(F.lit(False))

    return let(F.regexp_replace(body, PLAIN_PARTS, ""), high)


def _ranked(spans: Column, rank: int) -> Column:
    """Spans that sort by start and then by ``rank``."""
    return F.transform(spans, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], s["kind"]))


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then in the order of the forms."""
    return F.sort_array(F.concat(*(_ranked(_located(text, form), rank) for rank, form in enumerate(FORMS))))


def random_spans(text: Column) -> Column:
    """Spans of strings whose characters are too evenly spread for words."""
    found = F.filter(_located(text, CANDIDATE), lambda s: _is_random(s["body"]))
    return _ranked(found, len(FORMS))


def scan(docs: DataFrame) -> DataFrame:
    """``docs`` with ``known`` and ``secrets``: spans of the known forms, and all spans, in text order.

    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn("known", known_spans(text))
    return found.withColumn("secrets", F.sort_array(F.concat("known", random_spans(text))))


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other columns, and null texts, stay."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def step(a: Column, s: Column) -> Column:
        gap = F.substring(text, a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        new = F.when(s["start"] >= a["at"], F.concat(a["out"], F.array(gap, F.lit(mask)))).otherwise(a["out"])
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), new.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rest = lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text)))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, rest)).otherwise(F.col("text"))
    # All other columns travel as one, whatever their names.
    others = F.struct(*(docs[c] for c in docs.columns)).alias("row")
    masked = scan(docs.select("text", others)).select(clean.alias("text"), "row")
    return masked.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the known forms, a hash of their spans, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return scan(docs.select("doc_id", "text")).select(
        "doc_id",
        *(count(f.kind).alias(f"n_{f.kind}") for f in FORMS),
        F.sha2(listed("known"), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )
