"""Feature definitions and estimators for the four models.

Tokens are feature-hashed into a fixed-size vector, so saved models contain no text from the data.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression

from seepwatch.functions import scoring
from seepwatch.functions.masks import shape
from seepwatch.functions.numbers import size_in_bytes
from seepwatch.functions.text import (
    ascii_lower,
    file_extension,
    file_name,
    folders,
    extract_plain_words,
)
from seepwatch.models.training import Classifier, LogRegressor

_NUM_HASH_FEATURES = 1 << 15

# L2 regularization strength as an equivalent number of examples, regardless of training set size.
_PRIOR_EXAMPLES = 4.0


def _tokens_expr(scalar_exprs: dict[str, str], array_exprs: dict[str, str]) -> str:
    """Build SQL for a `tokens` column of name=value strings from scalar and array expressions."""
    scalars = (
        f"concat('{name}=', coalesce(string({v}), '?'))"
        for name, v in scalar_exprs.items()
    )
    arrays = (
        f"transform({v}, one -> concat('{name}=', one))"
        for name, v in array_exprs.items()
    )
    return f"concat(array({', '.join(scalars)}), {', '.join(arrays)}) AS tokens"


def _build_logistic_regression(examples: int) -> LogisticRegression:
    return LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_EXAMPLES / examples,
        standardization=False,
        maxIter=50,
    )


def _build_token_stages(examples: int) -> list:
    hashing_tf = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    return [hashing_tf, _build_logistic_regression(examples)]


def _cross_with_rule(feature: str) -> str:
    return f"concat(rule, ':', string({feature}))"


_VALIDATORS = (scoring.has_valid_octets, scoring.passes_luhn, scoring.passes_mod97)

# Reads the output of `outside_hits.conform_records`.
REAL_LEAK = Classifier(
    features=[
        _tokens_expr(
            {
                "rule": "rule",
                "extension": file_extension("filepath"),
                "risk": "risk",
                "confidence": "round(confidence, 1)",
                "length": _cross_with_rule("floor(4 * log2(length(value)))"),
                "entropy": _cross_with_rule("floor(2 * measured_entropy)"),
                "alphabet": _cross_with_rule(
                    f"sort_array(array_distinct(split({shape('value')}, '')))"
                ),
                "checked": _cross_with_rule(
                    " OR ".join(validator("value") for validator in _VALIDATORS)
                ),
            },
            {
                "folder": folders("filepath"),
                "word": extract_plain_words("context", without="value"),
            },
        )
    ],
    stages=_build_token_stages,
    output="real_probability",
)

# Reads `filepath`, `status` and `size_bytes`, the metadata available before opening a file version.
HOLDS_SECRET = Classifier(
    features=[
        _tokens_expr(
            {
                "name": ascii_lower(file_name("filepath")),
                "extension": file_extension("filepath"),
                "status": "substr(status, 1, 1)",
                "size": "floor(2 * log2(size_bytes))",
                "kind": f"concat({file_extension('filepath')}, ':', floor(log2(size_bytes)))",
            },
            {"folder": folders("filepath")},
        )
    ],
    stages=_build_token_stages,
    output="leak_probability",
)

_LOG_MEGABYTES = f"ln(least({size_in_bytes('repo_size')}, 1e18) / 1e6 + 1e-3)"
_KNOWN_SIZE = f"if({size_in_bytes('repo_size')} IS NULL, NULL, {_LOG_MEGABYTES})"

# Clone features available before a scan. A hinge term gives size a second slope above about 150 MB.
_CLONE_FEATURES = {
    "log_size": f"coalesce({_KNOWN_SIZE}, 0)",
    "log_excess": f"greatest({_KNOWN_SIZE} - 5, 0)",
    "size_unknown": f"double({_KNOWN_SIZE} IS NULL)",
    "log_branches": "coalesce(log1p(branches_count), 0)",
    "branches_unknown": "double(branches_count IS NULL)",
}
_CLONE_COLUMNS = [f"{value} AS {name}" for name, value in _CLONE_FEATURES.items()]


def _build_clone_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(_CLONE_FEATURES), outputCol="features")


# Both models read `repo_size` and `branches_count`.
SCAN_SECONDS = LogRegressor(
    features=_CLONE_COLUMNS,
    stages=lambda examples: [
        _build_clone_assembler(),
        LinearRegression(weightCol="weight", regParam=1 / examples, solver="normal"),
    ],
    output="predicted_seconds",
)
TIMES_OUT = Classifier(
    features=_CLONE_COLUMNS,
    stages=lambda examples: [
        _build_clone_assembler(),
        _build_logistic_regression(examples),
    ],
    output="timeout_probability",
)
