"""Helpers for building small test corpora."""

import re
import string

from tests.support import frame

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def documents(spark, texts):
    """Create a DataFrame from `(doc_id, text)` pairs, or from texts assigned zero-based IDs."""
    rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return frame(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df, *names):
    """Add the named columns, plus others that collide with operator internals or need quoting."""
    default_names = (
        "id",
        "row",
        "key",
        "count",
        "start",
        "words",
        "_route",
        "a.b",
        "odd `name`",
    )
    return df.selectExpr(
        "*",
        *(
            f"map('extra', 1) AS `{name.replace('`', '``')}`"
            for name in (*default_names, *names)
        ),
    )


def write_table(folder, name, df):
    df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def collect_by_key(df, key="doc_id"):
    """Collect the rows as dictionaries, indexed by the `key` column."""
    return {row[key]: row for row in df.toArrow().to_pylist()}


def random_text(rng, num_words, vocabulary=400):
    """Generate text from synthetic words with a skewed frequency distribution."""
    word_ids = (int(vocabulary * rng.random() ** 2) for _ in range(num_words))
    return " ".join(
        "w" + "".join(chr(97 + int(digit)) for digit in str(n)) for n in word_ids
    )
