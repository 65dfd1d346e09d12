"""Default detection rules for well-known token formats and common types of PII."""

from seepwatch.rules import Rule, RuleSet

DEFAULT_RULES = RuleSet(
    [
        Rule(
            rule="aws_access_key",
            rule_group="secret",
            pattern="AKIA[0-9A-Z]{16}",
            base_score=8.0,
            confidence=0.95,
            keywords=["akia"],
            suggestion="Disable this access key and issue a new one.",
        ),
        Rule(
            rule="git_host_token",
            rule_group="secret",
            pattern="gh[pousr]_[A-Za-z0-9]{36}",
            base_score=8.0,
            confidence=0.95,
            keywords=["auth", "ghp_", "token"],
            suggestion="Revoke this token at the code host.",
        ),
        Rule(
            rule="private_key",
            rule_group="secret",
            pattern=(
                "(?s)-----BEGIN [A-Z ]*PRIVATE KEY-----(?:.*?-----END [A-Z ]*PRIVATE KEY-----|.*)"
            ),
            base_score=9.0,
            confidence=0.99,
            keywords=["private key"],
            suggestion="Replace the key pair.",
        ),
        Rule(
            rule="hex_token",
            rule_group="secret",
            pattern='[Tt][Oo][Kk][Ee][Nn] *= *"([0-9A-Fa-f]{40})"',
            value_group=1,
            base_score=6.0,
            confidence=0.8,
            keywords=["token"],
            suggestion="Renew this token and load it at run time.",
        ),
        Rule(
            rule="high_entropy",
            rule_group="deep",
            pattern="[A-Za-z0-9+/_-]{32,}",
            validator="entropy",
            base_score=3.0,
            confidence=0.5,
            keywords=["secret", "key", "token"],
            suggestion="Check whether this string is a credential.",
        ),
        Rule(
            rule="email",
            rule_group="any",
            pattern=r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
            base_score=2.0,
            confidence=0.9,
            keywords=["@"],
            suggestion="Use a role address instead.",
        ),
        Rule(
            rule="ipv4",
            rule_group="any",
            pattern=r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}",
            validator="octets",
            base_score=1.0,
            confidence=0.7,
            keywords=["host", "peer"],
            suggestion="Move this address into deployment settings.",
        ),
        Rule(
            rule="payment_card",
            rule_group="any",
            pattern="[0-9]{16,}",
            validator="luhn",
            base_score=6.0,
            confidence=0.9,
            keywords=["card"],
            suggestion="Remove the card number and tell its issuer.",
        ),
        Rule(
            rule="us_phone",
            rule_group="us",
            pattern=r"\+1 \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
            base_score=3.0,
            confidence=0.8,
            keywords=["phone"],
            suggestion="Remove the phone number.",
        ),
        Rule(
            rule="us_ssn",
            rule_group="us",
            pattern="[0-9]{3}-[0-9]{2}-[0-9]{4}",
            base_score=6.0,
            confidence=0.7,
            keywords=["ssn"],
            suggestion="Remove the number and tell its holder.",
        ),
        Rule(
            rule="iban",
            rule_group="eu",
            pattern="[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
            validator="mod97",
            base_score=5.0,
            confidence=0.9,
            keywords=["iban"],
            suggestion="Remove the account number.",
        ),
    ]
)
