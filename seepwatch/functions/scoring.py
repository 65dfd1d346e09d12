"""Validators that filter out false positives, and risk scoring for the remaining matches."""

from seepwatch.functions.text import matches_whole

# Generated keys reach this many bits per character; words and hex digests do not.
RANDOM_ENTROPY = 4.5

BONUS_ENTROPY = 3.5
MAX_SCORE = 10
HIGH_SCORE = 5
MEDIUM_SCORE = 3


def has_valid_octets(value: str) -> str:
    """Check that each dot-separated part is a number no greater than 255."""
    return f"forall(split({value}, '[.]'), octet -> (try_cast(octet AS int) <= 255) IS TRUE)"


def passes_luhn(value: str) -> str:
    """Check that a value is 16 digits with a valid Luhn check digit (ISO/IEC 7812)."""
    return f"(length({value}) = 16 AND luhn_check({value}))"


def passes_mod97(value: str) -> str:
    """Check that an account number has valid IBAN check digits (ISO 13616)."""
    rotated = f"concat(substr({value}, 5), substr({value}, 1, 4))"
    remainder = f"""aggregate(
        transform(split({rotated}, ''), glyph -> int(conv(glyph, 36, 10))), 0,
        (rest, worth) -> (rest * if(worth < 10, 10, 100) + worth) % 97)"""
    return f"if({matches_whole(value, '[A-Za-z0-9]+')}, {remainder} = 1, false)"


# SQL predicates over a `hit`, keyed by the name used in a rule's `validator` column.
VALIDATORS = {
    "entropy": f"hit.entropy >= {RANDOM_ENTROPY}",
    "octets": has_valid_octets("hit.value"),
    "luhn": passes_luhn("hit.value"),
    "mod97": passes_mod97("hit.value"),
}


def score(base_score: str, entropy: str) -> str:
    """Return the rule's base score, plus one for a high-entropy value, capped at `MAX_SCORE`."""
    return f"least({base_score} + int({entropy} >= {BONUS_ENTROPY}), {MAX_SCORE}D)"


def risk(risk_score: str) -> str:
    """Map a score to its risk level."""
    return f"""CASE
        WHEN {risk_score} >= {HIGH_SCORE} THEN 'HIGH'
        WHEN {risk_score} >= {MEDIUM_SCORE} THEN 'MEDIUM'
        ELSE 'LOW' END"""
