"""Text column helpers: case folding, cleaning, blank tests and tokenizing.

Everything here is a native Spark expression, so it runs inside whole-stage code
generation. Spark's ``lower`` applies full Unicode case mapping (``İ`` becomes ``i``
plus a combining dot, a final capital sigma becomes ``ς``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space as a Java regex class.
WHITE_SPACE = r"\p{IsWhite_Space}"

# Separators of the feature tokenizer: space, tab, newline, vertical tab, form feed, CR.
TOKEN_SEPARATORS = r"[ \t\n\x0B\f\r]"

URL_PATTERN = r"https?://[^\p{IsWhite_Space}]*"
# A mention ends where a URL begins, so both can be dropped in one pass.
URL_OR_MENTION_PATTERN = URL_PATTERN + r"|@(?:(?!http://|https://)[\p{L}\p{N}_])+"
# Runs of anything other than letters, combining marks, decimal digits and apostrophes. Single
# spaces are left out, as they stay as they are.
GAP_PATTERN = r"[^\p{L}\p{M}\p{Nd}' ][^\p{L}\p{M}\p{Nd}']*| [^\p{L}\p{M}\p{Nd}']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True when text is null, empty, or made only of Unicode White_Space characters.

    A zero-width space is not white space, so text holding one is not blank.
    """
    text = _col(text)
    return text.isNull() | ~text.rlike(r"[^\p{IsWhite_Space}]")


def clean_text(text: Column | str, stop_words=()) -> Column:
    """The ``filtered_text`` of a post.

    Lower-case, drop URLs (``http://`` or ``https://`` up to the next white space) and
    mentions (``@`` and a run of letters, digits or underscores), turn every other
    character that is not a letter, combining mark, decimal digit, apostrophe or white
    space into a space, then collapse white-space runs to one space and trim. Null stays
    null; text with nothing left becomes the empty string.

    ``stop_words`` (lower-case words) are removed afterwards, keeping word order. None
    are removed by default: common stop-word lists hold lexicon terms such as ``i``,
    ``my``, ``what`` and ``how``.
    """
    t = F.lower(_col(text))
    t = F.regexp_replace(t, URL_OR_MENTION_PATTERN, "")
    t = F.regexp_replace(t, GAP_PATTERN, " ")
    t = F.btrim(t, F.lit(" "))
    stop = sorted(set(stop_words))
    if not stop:
        return t
    kept = F.filter(F.split(t, " "), lambda w: (w != "") & ~w.isin(stop))
    return F.when(t.isNotNull(), F.array_join(kept, " "))


def split_words(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order; null for null text."""
    # One mention of the text: each further one would work out its expression again.
    return F.array_remove(F.split(_col(text), WHITE_SPACE + "+"), "")


def clean_words(text: Column | str) -> Column:
    """The words of the ``clean_text`` of a post, in order; null for null text."""
    return F.array_remove(F.split(clean_text(text), " "), "")


def tokenize(text: Column | str) -> Column:
    """Lower-case tokens split at every single separator character.

    The semantics of the feature tokenizer: leading and inner empty tokens stay,
    trailing empty tokens go, the empty text gives one empty token and a text made only
    of separators gives an empty list. Punctuation stays attached to its word.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, TOKEN_SEPARATORS + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, TOKEN_SEPARATORS))
    )


def non_empty_tokens(tokens: Column | str) -> Column:
    """The tokens of a token list that are not the empty string."""
    return F.filter(_col(tokens), lambda t: t != "")
