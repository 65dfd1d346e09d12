"""Detection rules, defined as plain data and validated once before scanning."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame

from seepwatch.functions.matching import validate_pattern
from seepwatch.functions.scoring import VALIDATORS
from seepwatch.functions.sql import literal

# Rules are embedded in every query plan, so the rules table must stay small.
MAX_RULES = 10_000

# Credential rule groups enabled in each mode. All other groups detect PII: `any` applies to
# every region and the rest are named after their region.
MODES = {"balanced": ("secret",), "deep": ("secret", "deep")}
CREDENTIAL_GROUPS = MODES["deep"]


class InvalidRuleError(ValueError):
    """Raised for a rule that would fail or silently miss values during a scan."""


@dataclass(frozen=True, kw_only=True)
class Rule:
    """A detection pattern with its scoring and remediation metadata.

    The sensitive value is capture group `value_group` of `pattern` (RE2 syntax) and is reported
    only if it passes `validator`. `keywords` apply only when the keyword filter is enabled.
    """

    rule: str
    rule_group: str
    pattern: str
    value_group: int = 0
    validator: str | None = None
    base_score: float
    confidence: float
    keywords: Sequence[str] = ()
    suggestion: str

    def __post_init__(self) -> None:
        keywords = tuple(keyword for keyword in self.keywords if keyword is not None)
        object.__setattr__(self, "keywords", keywords)
        if self.validator is not None and self.validator not in VALIDATORS:
            raise InvalidRuleError(
                f"rule {self.rule}: unknown validator {self.validator!r}"
            )
        try:
            validate_pattern(self.pattern, self.value_group)
        except ValueError as error:
            raise InvalidRuleError(f"rule {self.rule}: {error}") from None


class RuleSet:
    """The rules for a scan. With `keyword_filter`, a rule skips text with none of its keywords."""

    def __init__(self, rules: Iterable[Rule], keyword_filter: bool = False) -> None:
        self._rules = sorted(rules, key=lambda rule: rule.rule)
        self.keyword_filter = keyword_filter
        if duplicates := [
            name for name, count in Counter(self.names).items() if count > 1
        ]:
            raise InvalidRuleError(f"rules defined twice: {', '.join(duplicates)}")

    @classmethod
    def from_table(cls, table: DataFrame) -> RuleSet:
        """Load and validate a table with one rule per row."""
        rows = table.select(*[field.name for field in fields(Rule)]).take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise InvalidRuleError(f"a scan takes at most {MAX_RULES} rules")
        return cls.from_records(row.asDict() for row in rows)

    @classmethod
    def from_records(cls, records: Iterable[dict]) -> RuleSet:
        """Build a rule set from dictionaries in the format returned by `to_records`."""
        return cls(Rule(**record) for record in records)

    def to_records(self) -> list[dict]:
        """Return the rules as dictionaries for conversion to JSON or a DataFrame."""
        return [asdict(rule) for rule in self]

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def __len__(self) -> int:
        return len(self._rules)

    @property
    def names(self) -> list[str]:
        """The rule names in ascending order."""
        return [rule.rule for rule in self]

    def where(self, predicate: Callable[[Rule], bool]) -> RuleSet:
        """Return the rules that satisfy `predicate`."""
        return RuleSet(filter(predicate, self), self.keyword_filter)

    def groups(self, *groups: str) -> RuleSet:
        """Return the rules in the given groups."""
        return self.where(lambda rule: rule.rule_group in groups)

    def personal_data(self, regions: Sequence[str] | None = None) -> RuleSet:
        """Return the PII rules that apply globally or in `regions`; None means all regions."""
        pii_rules = self.where(lambda rule: rule.rule_group not in CREDENTIAL_GROUPS)
        return pii_rules if regions is None else pii_rules.groups("any", *regions)

    def for_scan(
        self,
        mode: str = "deep",
        regions: Sequence[str] | None = None,
        include_pii: bool = True,
        force_scan_all: bool = True,
    ) -> RuleSet:
        """Select the rules for the given detector settings. The defaults select all rules."""
        if mode not in MODES:
            raise ValueError(f"unknown mode {mode!r}; use one of {', '.join(MODES)}")
        pii_rules = self.personal_data(regions) if include_pii else ()
        return RuleSet([*self.groups(*MODES[mode]), *pii_rules], not force_scan_all)

    def lookup(self, attribute: str, name_expr: str) -> str:
        """Build a SQL expression that looks up `attribute` for the rule named by `name_expr`."""
        data_type = "double" if attribute in ("base_score", "confidence") else "string"
        entries = (
            f"{literal(rule.rule)}, {literal(getattr(rule, attribute))}"
            for rule in self
        )
        return (
            f"CAST(map({', '.join(entries)}) AS map<string, {data_type}>)[{name_expr}]"
        )
