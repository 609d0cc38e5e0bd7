"""A plain-Python version of the trend job, row by row, for cross-checking.

Written directly from the rules, with no Spark: it reads the parquet tables
with pyarrow and computes messages, tags, countries, sentiment, cells and
per-key metrics with loops and dictionaries. It is slow and only meant for
the small test tables.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import regex

SEP = " /TLOC/ "
JAVA_SPACE = " \t\n\x0b\x0c\r"
CONTROL = "".join(chr(c) for c in range(0x21))
PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def read(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def epoch_us(ts) -> int:
    # pyarrow gives timezone-aware datetimes for UTC-adjusted timestamps
    import datetime as dt

    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def distinct_records(tables_dir: str, topics: list[str] | None = None) -> list[dict]:
    seen = {}
    for r in read(tables_dir, "topic_messages"):
        if topics is not None and r["topic"] not in topics:
            continue
        k = (r["topic"], r["shard"], r["log_offset"])
        if k not in seen:
            seen[k] = {
                "topic": r["topic"],
                "shard": r["shard"],
                "log_offset": r["log_offset"],
                "key": None if r["msg_key"] is None else r["msg_key"].decode("utf-8", "replace"),
                "value": None if r["msg_value"] is None else r["msg_value"].decode("utf-8", "replace"),
                "ts": r["broker_ts"],
            }
    return list(seen.values())


def java_split(s: str, sep: str) -> list[str]:
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def decode(value: str | None):
    """(location, text) of a kept message, else None."""
    if value is None:
        return None
    parts = java_split(value, SEP)
    if len(parts) < 2:
        return None
    return parts[0], parts[1]


def hashtag_tokens(value: str) -> list[tuple[int, str]]:
    out = []
    for i, tok in enumerate(value.split(" ")):
        if tok.startswith("#") and len("".join(ch for ch in tok if ch not in JAVA_SPACE)) > 1:
            out.append((i, tok))
    return out


def normalize_tag(raw: str) -> str:
    return re.sub(r"([A-Za-z0-9_]*RT)|[^a-zA-Z0-9#]", "", raw)


def strip_control(s: str) -> str:
    return s.strip(CONTROL)


def country(location: str | None) -> str:
    if location is None or location == "":
        return "UNKNOWN"
    if "," in location:
        parts = java_split(location, ",")
        if not parts:
            return "UNKNOWN"
        c = strip_control("".join(ch for ch in parts[-1] if ch not in PUNCT))
        if len(c) == 2 and len(parts) == 2:
            c = "USA"
    else:
        c = strip_control(location)
    return "UNKNOWN" if c == "" else c.upper()


_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def clean(text: str) -> str:
    t = regex.sub(r"((?<!" + _WORD_CHAR + r")[A-Za-z0-9_]*RT)|[^a-zA-Z0-9 \t\n\x0b\x0c\r.,!@]", "", text)
    t = re.sub(r"http[^ \t\n\x0b\x0c\r]+", "", t)
    t = re.sub(r"@[A-Za-z0-9_]+", "Foo", t)
    t = re.sub(r"^Foo", "", t)
    t = re.sub(r"[ \t\n\x0b\x0c\r]+", " ", t)
    return strip_control(t)


def sentences(cleaned: str) -> list[str]:
    return [s.strip(" ") for s in re.findall(r"[^.!]+[.!]*", cleaned) if s.strip(" ")]


def lexicon_map(tables_dir: str) -> dict[str, int]:
    m: dict[str, int] = {}
    for r in read(tables_dir, "sentiment_lexicon"):
        tok = strip_control(r["token"]).lower()
        v = r["valence"] if r["valence"] is not None else 0
        m[tok] = max(m.get(tok, v), v)
    return m


def sentence_class(sentence: str, lex: dict[str, int]) -> int:
    total = sum(lex.get(w.lower(), 0) for w in re.findall(r"[A-Za-z0-9]+", sentence))
    return max(0, min(4, 2 + total))


def message_score(text: str, lex: dict[str, int]) -> float:
    sents = sentences(clean(text))
    if not sents:
        return 2.0
    num = sum(sentence_class(s, lex) * len(s) for s in sents)
    den = sum(len(s) for s in sents)
    return max(0.0, min(4.0, num / den))


def label(s: float) -> str:
    if s is None or (isinstance(s, float) and math.isnan(s)):
        return "UNKNOWN"
    for bound, name in [(1, "VERY_NEGATIVE"), (2, "NEGATIVE"), (3, "NEUTRAL"), (4, "POSITIVE"), (5, "VERY_POSITIVE")]:
        if s < bound:
            return name
    return "UNKNOWN"


def observations(tables_dir: str, topics=None) -> list[dict]:
    lex = lexicon_map(tables_dir)
    out = []
    for r in distinct_records(tables_dir, topics):
        d = decode(r["value"])
        if d is None:
            continue
        loc, text = d
        s = message_score(text, lex)
        c = country(loc)
        for pos, tok in hashtag_tokens(r["value"]):
            out.append(
                {"key": (r["topic"], r["shard"], r["log_offset"]), "token_pos": pos, "ts": epoch_us(r["ts"]),
                 "hashtag": normalize_tag(tok), "sentiment": s, "country": c}
            )
    return out


def cells(obs: list[dict], window: int = 60, slide: int = 15) -> dict:
    acc: dict = defaultdict(lambda: [0, 0.0])
    for o in obs:
        ts = o["ts"]
        k = ts // (slide * 1_000_000) + 1
        while (k * slide - window) * 1_000_000 <= ts:
            a = acc[(k * slide, o["hashtag"], o["country"])]
            a[0] += 1
            a[1] += o["sentiment"]
            k += 1
    return {key: (v[0], v[1], v[1] / v[0]) for key, v in acc.items()}


def velocity(f, prev):
    if prev is None:
        return 1.0
    if prev > 0:
        return (f - prev) / prev
    return 1.0 if f > 0 else 0.0


def trend_rows(cell_map: dict) -> dict:
    by_key = defaultdict(list)
    for (t, h, c), (f, ssum, s) in cell_map.items():
        by_key[(h, c)].append((t, f, s))
    rows = {}
    for (h, c), items in by_key.items():
        items.sort()
        prev_f = prev_v = None
        for t, f, s in items:
            v = velocity(f, prev_f)
            m = 0.0 if prev_v is None else v - prev_v
            score = max(0.0, min(1.0, 0.4 * (math.sqrt(f) / 10) + 0.3 * ((s + 1) / 10) + 0.3 * ((1 + m) / 2)))
            rows[(t, h, c)] = {"sentiment_score": s, "sentiment_type": label(s), "frequency": f,
                               "trend_velocity": v, "trend_momentum": m, "trend_score": score}
            prev_f, prev_v = f, v
    return rows


def ema_rows(cell_map: dict, alpha: float = 0.3) -> dict:
    by_key = defaultdict(list)
    for (t, h, c), (f, _, _) in cell_map.items():
        by_key[(h, c)].append((t, f))
    out = {}
    for (h, c), items in by_key.items():
        items.sort()
        e = None
        for t, f in items:
            e = float(f) if e is None else alpha * f + (1 - alpha) * e
            out[(t, h, c)] = e
    return out


def keyed_series(cell_map: dict) -> dict:
    """(hashtag, country) -> [(timestamp, frequency, sentiment_score)] in time order."""
    by_key = defaultdict(list)
    for (t, h, c), (f, _, s) in cell_map.items():
        by_key[(h, c)].append((t, f, s))
    for v in by_key.values():
        v.sort()
    return by_key


def rejection_reason(value: str | None) -> str | None:
    if value is None:
        return "null_value"
    if SEP not in value:
        return "no_separator"
    if decode(value) is None:
        return "no_text"
    if not hashtag_tokens(value):
        return "no_hashtag"
    return None
