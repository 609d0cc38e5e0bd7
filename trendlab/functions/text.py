"""Column functions for the text side of the job: wire format, tags, countries.

Each function maps Columns to a Column and uses only Spark SQL built-ins, so
it runs inside whole-stage code generation (or the JVM's higher-order
function evaluator) with no Python on the data path. Regular expressions are
``java.util.regex`` patterns, which is what Spark evaluates.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wire format: location and text of a post joined by this separator.
SEPARATOR = " /TLOC/ "
# The separator as a literal Java regex, for split().
_SEPARATOR_REGEX = r"\Q /TLOC/ \E"

# Characters U+0000 .. U+0020: what Java's String.trim() removes at both ends.
_CONTROL_AND_BLANK = "".join(chr(c) for c in range(0x21))

# The 32 ASCII punctuation characters (POSIX [:punct:]).
_ASCII_PUNCT = r"[!-/:-@\[-`{-~]"

# Java's \s: ASCII whitespace (space, tab, newline, vertical tab, form feed, CR).
_JAVA_SPACE = r"[ \t\n\x0B\f\r]"

# Tag normalisation: drop word runs ending in RT and every char but a-zA-Z0-9#.
_TAG_DROP = r"([A-Za-z0-9_]*RT)|[^a-zA-Z0-9#]"
# The same for tags without "RT", which need no search for such runs.
_TAG_DROP_NO_RT = r"[^a-zA-Z0-9#]+"

# Text cleaning before sentiment scoring, applied in this order.
# 1. A word-start run ending in RT (retweet marks), then every char that is not a
#    letter, digit, whitespace or one of . , ! @. The word start is written as
#    a look-behind on Unicode letters, digits and '_' so the result does not
#    depend on the JVM's definition of \b.
_CLEAN_RETWEET = r"(?=[A-Za-z0-9_])(?<![A-Za-z0-9_\p{L}\p{Nd}])[A-Za-z0-9_]*RT"
#    The dropped characters are listed one by one: a lookup, where ranges are compared in turn.
_CLEAN_KEPT = string.ascii_letters + string.digits + string.whitespace + ".,!@"
_CLEAN_DROP = "[" + "".join(rf"\x{c:02x}" for c in range(256) if chr(c) not in _CLEAN_KEPT) + r"\x{100}-\x{10ffff}]+"
# 2. Links.
_CLEAN_LINK = r"http\S+"
# 3. Mentions become a placeholder word.
_CLEAN_MENTION = r"@\w+"
_MENTION_WORD = "Foo"
# 4. The placeholder at the very start is removed once.
_CLEAN_LEADING = r"^Foo"
# 5. Whitespace runs collapse to one blank; single blanks, which most are, stay unmatched.
_CLEAN_SPACE = r"\s\s+|[^\S ]"

# A sentence: characters other than . and !, then any run of . and !.
_SENTENCE = r"[^.!]+[.!]*"
# A word for lexicon lookup: a run of ASCII letters and digits.
_WORD = r"[A-Za-z0-9]+"

UNKNOWN = "UNKNOWN"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_control(c) -> Column:
    """Remove characters <= U+0020 at both ends, like Java's ``String.trim``."""
    return F.trim(_col(c), F.lit(_CONTROL_AND_BLANK))


def default_location(c) -> Column:
    """Profile location stripped at both ends; null or empty gives 'UNKNOWN'."""
    stripped = strip_control(c)
    return F.when(stripped.isNull() | (stripped == ""), F.lit(UNKNOWN)).otherwise(stripped)


def encode_message(location, text) -> Column:
    """Wire value ``location + ' /TLOC/ ' + text``; the text is kept as it is."""
    return F.concat(_col(location), F.lit(SEPARATOR), _col(text))


def decode_utf8(c) -> Column:
    """Bytes to text as UTF-8, each malformed byte sequence becoming U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def message_parts(value) -> Column:
    """Pieces of a wire value around the separator, trailing empties included."""
    return F.split(_col(value), _SEPARATOR_REGEX, -1)


# A value is kept when the text after its first separator is not empty and
# not only more separators: exactly when splitting on the separator and
# dropping trailing empty pieces leaves two or more pieces.
_KEPT = r"(?s)^.*?\Q /TLOC/ \E(?!(?:\Q /TLOC/ \E)*\z)"


def message_is_kept(value) -> Column:
    """True when the value has a location part and a text part."""
    v = _col(value)
    return v.isNotNull() & v.rlike(_KEPT)


def message_location(parts) -> Column:
    return F.get(_col(parts), 0)


def message_text(parts) -> Column:
    return F.get(_col(parts), 1)


def message_tokens(value) -> Column:
    """Tokens of a whole wire value split on single blanks (tabs stay inside)."""
    return F.split(_col(value), " ", -1)


def is_hashtag_token(token) -> Column:
    """A token that starts with '#' and keeps > 1 chars once whitespace is removed."""
    t = _col(token)
    return t.startswith("#") & (F.char_length(F.regexp_replace(t, _JAVA_SPACE, "")) > 1)


def normalize_hashtag(raw) -> Column:
    """Tag as the trend rows use it: only ASCII letters, digits and '#', case kept."""
    tag = _col(raw)
    return F.when(tag.contains("RT"), F.regexp_replace(tag, _TAG_DROP, "")).otherwise(F.regexp_replace(tag, _TAG_DROP_NO_RT, ""))


def _country_pieces(loc: Column) -> Column:
    # Pieces of the location split on ',' after trailing empty pieces are dropped.
    return F.split(F.regexp_replace(loc, r",+\z", ""), ",", -1)


def _country_tail(pieces: Column) -> Column:
    # Last piece without ASCII punctuation, stripped.
    return strip_control(F.regexp_replace(F.element_at(pieces, -1), _ASCII_PUNCT, ""))


def _country_label(loc: Column, pieces: Column, tail: Column) -> Column:
    with_comma = F.when(
        (F.char_length(tail) == 2) & (F.size(pieces) == 2), F.lit("USA")
    ).otherwise(tail)
    return F.when(F.instr(loc, ",") > 0, with_comma).otherwise(strip_control(loc))


def _country_final(loc: Column, label: Column) -> Column:
    return F.when(
        loc.isNull() | (loc == "") | label.isNull() | (label == ""), F.lit(UNKNOWN)
    ).otherwise(F.upper(label))


def country_of(location) -> Column:
    """Country label of a free-text location; never fails.

    With a comma the last piece (trailing empty pieces dropped) is used,
    stripped of ASCII punctuation; a two-letter tail of a two-piece location
    counts as 'USA' (``City, ST``). Without a comma the whole stripped
    location is used. The label is upper-cased; anything empty is 'UNKNOWN'.

    As a single expression some steps appear more than once; on a DataFrame
    prefer ``with_country``, which computes each step once.
    """
    loc = _col(location)
    pieces = _country_pieces(loc)
    return _country_final(loc, _country_label(loc, pieces, _country_tail(pieces)))


def with_country(df, location: str = "location", out: str = "country"):
    """``df`` with column ``out`` = ``country_of(location)``, each step computed once.

    The steps are separate projections; Catalyst does not merge a costly
    expression into a projection that uses it more than once.
    """
    loc = F.col(location)
    return (
        df.withColumn("_c_pieces", _country_pieces(loc))
        .withColumn("_c_tail", _country_tail(F.col("_c_pieces")))
        .withColumn("_c_label", _country_label(loc, F.col("_c_pieces"), F.col("_c_tail")))
        .withColumn(out, _country_final(loc, F.col("_c_label")))
        .drop("_c_pieces", "_c_tail", "_c_label")
    )


def clean_text(text) -> Column:
    """Text prepared for sentiment scoring (retweet marks, links, mentions removed).

    Only texts containing "RT" are searched for retweet marks.
    """
    raw = _col(text)
    t = F.when(raw.contains("RT"), F.regexp_replace(raw, _CLEAN_RETWEET, "")).otherwise(raw)
    t = F.regexp_replace(t, _CLEAN_DROP, "")
    t = F.regexp_replace(t, _CLEAN_LINK, "")
    t = F.regexp_replace(t, _CLEAN_MENTION, _MENTION_WORD)
    t = F.regexp_replace(t, _CLEAN_LEADING, "")
    t = F.regexp_replace(t, _CLEAN_SPACE, " ")
    return strip_control(t)


def sentences(cleaned) -> Column:
    """Sentences of a cleaned text, stripped, empty ones dropped, in text order."""
    found = F.regexp_extract_all(_col(cleaned), F.lit(_SENTENCE), 0)
    return F.filter(F.transform(found, lambda s: F.trim(s)), lambda s: s != "")


def words(sentence) -> Column:
    """Lower-cased runs of ASCII letters and digits of a sentence."""
    return F.transform(F.regexp_extract_all(_col(sentence), F.lit(_WORD), 0), lambda w: F.lower(w))


def word_list(sentence: str) -> list[str]:
    """``words`` of a plain string, for models that work on strings."""
    return [w.lower() for w in re.findall(_WORD, sentence)]


def ascii_words(sentence) -> Column:
    """``words`` for ASCII-only text (as cleaned text is), in one pass.

    Lower-casing first is equal for ASCII input and saves a per-word step.
    """
    return F.regexp_extract_all(F.lower(_col(sentence)), F.lit("[a-z0-9]+"), 0)


def sentence_matches(cleaned) -> Column:
    """Raw sentence matches of a cleaned text, before stripping (may be blank)."""
    return F.regexp_extract_all(_col(cleaned), F.lit(_SENTENCE), 0)


def hour_start(ts) -> Column:
    """Epoch seconds of the start of the epoch-aligned hour holding ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * 3600
