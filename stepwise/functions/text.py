"""Column expressions for cleaning and tokenizing step text.

All of them are native Spark expressions, so they run inside whole-stage
code generation and never send rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard 179-word English stop-word list (NLTK's "english" corpus),
# in its published order. Used by normalize_text to drop filler words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you",
    "you're", "you've", "you'll", "you'd", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "she's", "her", "hers",
    "herself", "it", "it's", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "that'll", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did",
    "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against",
    "between", "into", "through", "during", "before", "after", "above",
    "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when",
    "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own",
    "same", "so", "than", "too", "very", "s", "t", "can", "will", "just",
    "don", "don't", "should", "should've", "now", "d", "ll", "m", "o", "re",
    "ve", "y", "ain", "aren", "aren't", "couldn", "couldn't", "didn",
    "didn't", "doesn", "doesn't", "hadn", "hadn't", "hasn", "hasn't",
    "haven", "haven't", "isn", "isn't", "ma", "mightn", "mightn't", "mustn",
    "mustn't", "needn", "needn't", "shan", "shan't", "shouldn", "shouldn't",
    "wasn", "wasn't", "weren", "weren't", "won", "won't", "wouldn",
    "wouldn't",
)

# Whitespace as Python's str.split() sees it: Unicode White_Space plus the
# four ASCII information separators (0x1C-0x1F).
WHITESPACE = r"\s\x1c-\x1f"
_WS_RUN = rf"(?U)[{WHITESPACE}]+"
_NOT_ASCII_WORD = rf"(?U)[^a-z0-9{WHITESPACE}]"
_EDGE_WS = rf"(?U)^[{WHITESPACE}]+|[{WHITESPACE}]+$"
# A token of the sequence model: the separator marker or a run of ASCII
# letters and digits.
TOKEN_PATTERN = r"<sep>|[a-z0-9]+"
# A word of the TF-IDF features: two or more Unicode letters, digits or '_'.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

SEP = "<sep>"
CLS = "<cls>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def normalize_text(c: Column | str,
                   stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> Column:
    """Lower-case ASCII words of ``c`` without stop words or 1-letter words.

    Null gives ''. Characters other than a-z, 0-9 and whitespace are deleted,
    joining their neighbours ("e-learning" becomes "elearning").
    """
    stops = sorted(set(stop_words))
    kept = F.regexp_replace(F.lower(F.coalesce(_col(c), F.lit(""))), _NOT_ASCII_WORD, "")
    words = F.split(kept, _WS_RUN)

    def keep(w: Column) -> Column:
        cond = F.length(w) > 1
        return cond & ~w.isin(stops) if stops else cond        # a long list becomes a hash set

    return F.array_join(F.filter(words, keep), " ")


def combine_text(title: Column | str, description: Column | str,
                 null_text: str = "") -> Column:
    """Title, one space, description; a null side becomes ``null_text``."""
    return F.concat(F.coalesce(_col(title), F.lit(null_text)), F.lit(" "),
                    F.coalesce(_col(description), F.lit(null_text)))


def strip_prefix(c: Column | str) -> Column:
    """Text after the first colon, whitespace-stripped; null without a colon."""
    c = _col(c)
    pos = F.instr(c, ":")
    return F.when(pos > 0, strip_ws(c.substr(pos + 1, F.length(c))))


def tokenize(c: Column | str) -> Column:
    """Lower-case the text and pull out ``<sep>`` markers and ASCII word runs."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(TOKEN_PATTERN), 0)


def serialize_history(titles: Column | str) -> Column:
    """One token list for a history: ``<cls>`` then the steps' tokens with
    ``<sep>`` between steps. Null elements count as empty text."""
    joined = F.array_join(F.transform(_col(titles), lambda t: F.coalesce(t, F.lit(""))),
                          f" {SEP} ")
    return F.concat(F.array(F.lit(CLS)), tokenize(joined))


def pad_or_truncate(ids: Column | str, length: int, keep: str = "head") -> Column:
    """Exactly ``length`` ids: the first ones (or, with keep='tail', the first
    id followed by the latest ones), right-padded with 0."""
    ids = _col(ids)
    if keep == "head":
        cut = F.slice(ids, 1, length)
    elif keep == "tail":
        cut = F.when(F.size(ids) <= length, ids).otherwise(
            F.concat(F.slice(ids, 1, 1), F.slice(ids, -(length - 1), length - 1)))
    else:
        raise ValueError("keep must be 'head' or 'tail'")
    return F.concat(cut, F.array_repeat(F.lit(0), F.lit(length) - F.size(cut)))


def terms(c: Column | str) -> Column:
    """Lower-cased TF-IDF words of 2+ Unicode letters, digits or '_'."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))),
                                F.lit(TERM_PATTERN), 0)


# Reference SQL (DuckDB dialect) for the text columns of career_steps.

# Python's whitespace (str.isspace) spelled out for RE2.
RE2_WHITESPACE = (r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
       r"\x{202f}\x{205f}\x{3000}]")
_NOT_WORD = RE2_WHITESPACE.replace("[", "[^a-z0-9", 1)
_STOPS = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def normalize_text_sql(expr: str) -> str:
    """DuckDB expression equal to :func:`normalize_text` of ``expr``."""
    kept = f"regexp_replace(lower(coalesce({expr}, '')), '{_NOT_WORD}', '', 'g')"
    words = f"string_split_regex({kept}, '{RE2_WHITESPACE}+')"
    keep = f"list_filter({words}, lambda w: length(w) > 1 AND NOT list_contains({_STOPS}, w))"
    return f"array_to_string({keep}, ' ')"


def combine_text_sql(title: str, description: str, null_text: str = "") -> str:
    n = "'" + null_text.replace("'", "''") + "'"
    return f"(coalesce({title}, {n}) || ' ' || coalesce({description}, {n}))"


def tokenize_sql(expr: str) -> str:
    return f"regexp_extract_all(lower(coalesce({expr}, '')), '<sep>|[a-z0-9]+')"


NORMALIZE_TEXT_SQL = f"""
SELECT row_id, {normalize_text_sql('job_description_cp')} AS text FROM career_steps
"""

COMBINE_TEXT_SQL = f"""
SELECT row_id, {combine_text_sql('job_title_occ', 'job_description_cp')} AS text FROM career_steps
"""

STRIP_PREFIX_SQL = f"""
SELECT row_id,
       CASE WHEN instr(job_description_cp, ':') > 0
            THEN regexp_replace(substr(job_description_cp, instr(job_description_cp, ':') + 1),
                                '^{RE2_WHITESPACE}+|{RE2_WHITESPACE}+$', '', 'g') END AS body
FROM career_steps
"""

TOKENIZE_SQL = f"""
SELECT row_id, {tokenize_sql(combine_text_sql('job_title_occ', 'job_description_cp'))} AS tokens
FROM career_steps
"""

SERIALIZE_HISTORY_SQL = f"""
SELECT request_id,
       ['<cls>'] || {tokenize_sql("array_to_string(list_transform(history, lambda x: coalesce(x, '')), ' <sep> ')")} AS tokens,
       CAST(len(history) AS INT) AS n_steps
FROM prediction_requests
"""
