"""Plain Python reference implementations of text decoding, detection and masking."""

import math
import re
from collections import Counter
from decimal import Decimal
from functools import cache, partial

from tests.plain.data import (
    Row,
    distinct,
    expected,
    group_by,
    half_up,
    lower,
    merge_rows,
    get_fields,
    ratio,
    sha256,
)

PII_REGIONS = ("any", "us", "eu")


def shape(value):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


class FakedTextMatcher:
    """Equality matcher for synthetically masked text.

    A match may differ from `text` only at the `hidden` positions. It must preserve each
    character's class and leave none of the original `values` in place.
    """

    def __init__(self, text, hidden=None, values=None):
        self.text = text
        self.hidden = set(range(len(text))) if hidden is None else hidden
        values = [(0, text)] if values is None else values
        self.values = [
            (pos, value) for pos, value in values if re.search("[A-Za-z0-9]", value)
        ]

    def __eq__(self, other):
        return (
            shape(other) == shape(self.text)
            and all(
                a == b or i in self.hidden
                for i, (a, b) in enumerate(zip(other, self.text))
            )
            and not any(other.startswith(value, pos) for pos, value in self.values)
        )

    def __repr__(self):
        return f"Faked({self.text!r})"


def entropy(value):
    probabilities = [count / len(value) for count in Counter(value).values()]
    return float(half_up(-sum(p * math.log2(p) for p in probabilities), 4))


def luhn(value):
    digit_sums = [
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(value[::-1])
    ]
    return len(value) == 16 and sum(digit_sums) % 10 == 0


VALIDATORS = {
    None: lambda value: True,
    "entropy": lambda value: entropy(value) >= 4.5,
    "octets": lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    "luhn": luhn,
    "mod97": lambda value: int("".join(str(int(c, 36)) for c in value[4:] + value[:4]))
    % 97
    == 1,
}


def search(text, rules):
    findings = []
    for rule in rules:
        for match in re.finditer(rule.pattern, text or "", re.ASCII):
            value = match[rule.value_group]
            start = match.start(rule.value_group)
            if value and VALIDATORS[rule.validator](value):
                score = min(rule.base_score + (entropy(value) >= 3.5), 10.0)
                findings.append(
                    merge_rows(
                        rule,
                        value=value,
                        fingerprint=sha256(value),
                        span=range(start, start + len(value)),
                        start_pos=start + 1,
                        match_length=len(value),
                        line_num=text.count("\n", 0, start) + 1,
                        entropy=entropy(value),
                        score=score,
                        risk=(
                            "HIGH" if score >= 5 else "MEDIUM" if score >= 3 else "LOW"
                        ),
                        fake=FakedTextMatcher(value),
                    )
                )
    return sorted(findings, key=lambda hit: (hit.start_pos, hit.rule))


def redact(text, spans):
    """Return the redacted text and a map from each masked position to its output offset."""
    parts = []
    offset_map = {}
    cursor = 0
    output_length = 0
    for position in sorted(set().union(*spans)):
        if position - 1 not in offset_map:
            parts += [text[cursor:position], "REDACTED"]
            output_length += position - cursor + len("REDACTED")
        offset_map[position], cursor = output_length - 1, position + 1
    return "".join(parts) + text[cursor:], offset_map


def get_line_at(text, position):
    start = text.rfind("\n", 0, position) + 1
    end = text.find("\n", position)
    return start, text[start : end if end >= 0 else None].removesuffix("\r")[:200]


def add_contexts(text, hits):
    redacted, offset_map = redact(text, [hit.span for hit in hits])
    for hit in hits:
        hit.shareable_context = partial(shareable_context, text, hits, hit.span.start)
        hit.redacted_context = get_line_at(redacted, offset_map[hit.span.start])[1]
        start, line = get_line_at(text, hit.span.start)
        masked = {i for i in range(len(line)) if start + i in offset_map}
        values = [
            (h.span.start - start, h.value) for h in hits if h.line_num == hit.line_num
        ]
        hit.faked_context = FakedTextMatcher(line, masked, values)


def shareable_context(text, hits, position):
    """Return a matcher for the line at `position` with every occurrence of any hit value masked."""
    start, line = get_line_at(text, position)
    values = [
        (pos - start, value)
        for value in {hit.value for hit in hits}
        for pos in range(max(0, start - len(value)), start + len(line))
        if text.startswith(value, pos)
    ]
    masked = {i for pos, value in values for i in range(pos, pos + len(value))}
    return FakedTextMatcher(
        line, masked, [(pos, value) for pos, value in values if pos >= 0]
    )


def decode(content):
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="ignore").replace("\ufffd", "")


@cache
def objects(data):
    """Return git objects keyed by (repo, blob_id), with `state`, `text` and `hits` added."""
    objects_by_key = {}
    for row in data.git_objects:
        text = decode(row.content or b"") if row.object_type == "blob" else ""
        state = "readable" if text else "missing" if row.content is None else "empty"
        key = Row(repo=row.repo, blob_id=row.blob_id)
        hits = [merge_rows(hit, key) for hit in search(text, data.detection_rules)]
        add_contexts(text, hits)
        state = state if row.object_type == "blob" else "not_blob"
        objects_by_key[row.repo, row.blob_id] = merge_rows(
            row, text=text, state=state, hits=hits
        )
    return objects_by_key


def get_git_object(data, row):
    missing_object = Row(state="missing", text="", hits=[], size_bytes=None)
    return objects(data).get((row.repo, row.blob_id), missing_object)


def hits(data, *rule_groups):
    all_hits = (hit for git_object in objects(data).values() for hit in git_object.hits)
    return [hit for hit in all_hits if not rule_groups or hit.rule_group in rule_groups]


def first_non_null(*values):
    return next((value for value in values if value is not None), None)


def iter_external_records(data):
    for record in data.detector_hits:
        hit = Row(**record.hit)
        rule = first_non_null(hit.rule, hit.type, "Unknown")
        value = first_non_null(hit.match, hit.secret)
        yield merge_rows(record, hit, rule=rule, value=value)


@expected
def scannable_text(data):
    for key, row in objects(data).items():
        if row.state == "readable":
            dropped_bytes = len(row.content) - len(row.text.encode())
            yield *key, row.state, len(row.text), dropped_bytes, sha256(row.text)
        else:
            yield *key, row.state, None, None, None


@expected
def secret_findings(data):
    location_columns = "repo blob_id rule start_pos match_length line_num"
    findings = hits(data, "secret", "deep")
    return [
        get_fields(hit, f"{location_columns} entropy score risk confidence suggestion")
        for hit in findings
    ]


@expected
def pii_findings(data):
    columns = "repo blob_id rule start_pos rule_group match_length line_num score risk"
    return [get_fields(hit, columns) for hit in hits(data, *PII_REGIONS)]


@expected
def finding_location(data):
    for hit in hits(data):
        location = get_fields(hit, "repo blob_id rule start_pos match_length line_num")
        yield *location, hit.value[:-1].count("\n") + 1


@expected
def finding_entropy(data):
    return [
        get_fields(hit, "repo blob_id rule start_pos entropy") for hit in hits(data)
    ]


@expected
def finding_risk(data):
    columns = "repo blob_id rule start_pos score risk confidence suggestion"
    return [get_fields(hit, columns) for hit in hits(data)]


@expected
def mask_redact(data):
    return [
        (*get_fields(hit, "repo blob_id rule start_pos"), "REDACTED")
        for hit in hits(data)
    ]


@expected
def mask_synthetic(data):
    return [
        (*get_fields(h, "repo blob_id rule start_pos"), shape(h.value), h.fake)
        for h in hits(data)
    ]


@expected
def mask_context(data):
    for hit in hits(data):
        yield *get_fields(
            hit, "repo blob_id rule start_pos"
        ), "REDACTED", hit.redacted_context


@expected
def stream_scan(data):
    columns = "repo blob_id rule start_pos line_num score risk fake faked_context"
    return [get_fields(hit, columns) for hit in hits(data)]


@expected
def scrub_objects(data):
    for key, row in objects(data).items():
        if row.state == "readable":
            scrubbed, offset_map = redact(row.text, [hit.span for hit in row.hits])
            yield *key, len(row.hits), len(set(offset_map.values())), scrubbed


def find_occurrences(value, text):
    start = -1
    while (start := text.find(value, start + 1)) >= 0:
        yield range(start, start + len(value))


def gated(text, values):
    """Redact `values` from `text` and return (matched value count, span count, redacted text)."""
    matched = [value for value in values if value in text]
    redacted, offset_map = redact(
        text, [span for value in matched for span in find_occurrences(value, text)]
    )
    return len(matched), len(set(offset_map.values())), redacted


@expected
def publish_gate(data):
    external_hits = (row.hit for row in data.detector_hits if row.is_real is not False)
    values = {
        hit["secret"] if hit["match"] is None else hit["match"] for hit in external_hits
    }
    values = values.union(hit.value for hit in hits(data)) - {None, ""}
    texts = [
        ("report", row.folder, row.file_name, row.content) for row in data.report_files
    ]
    texts += [
        ("result", r.repo_name, str(r.scan_id), r.scanner_output)
        for r in data.scan_attempts
    ]
    texts += [("object", *row[:2], row[-1]) for row in scrub_objects(data)]
    for *key, text in texts:
        if text is not None:
            *counts, published = gated(text, values)
            yield *key, *counts, sha256(published)


@expected
def leak_audit(data):
    for scope in ("all", "secret"):
        leaked_hits = []
        for row in objects(data).values():
            masked_spans = [
                hit.span for hit in row.hits if scope in ("all", hit.rule_group)
            ]
            redacted = redact(row.text, masked_spans)[0]
            leaked_hits += [hit for hit in row.hits if hit.value in redacted]
        for rule in data.detection_rules:
            rule_leaks = [hit for hit in leaked_hits if hit.rule == rule.rule]
            hit_count = sum(hit.rule == rule.rule for hit in hits(data))
            yield scope, rule.rule, hit_count, len(rule_leaks), len(
                distinct(rule_leaks, "repo blob_id")
            )


@expected
def scan_mode_comparison(data):
    get_lowercase_text = cache(lambda key: lower(objects(data)[key].text))

    def has_keyword(hit):
        keywords = (lower(keyword) for keyword in hit.keywords if keyword is not None)
        return any(
            keyword in get_lowercase_text((hit.repo, hit.blob_id))
            for keyword in keywords
        )

    groups = ["secret", "deep", "any", "us", "eu"]
    for mode, group_count in {
        "balanced": 1,
        "deep": 2,
        "deep_us": 4,
        "deep_us_eu": 5,
    }.items():
        for forced in (True, False):
            findings = [
                hit
                for hit in hits(data, *groups[:group_count])
                if forced or has_keyword(hit)
            ]
            distinct_counts = len(distinct(findings, "repo blob_id")), len(
                distinct(findings, "repo")
            )
            yield mode, forced, len(findings), sum(
                hit.risk == "HIGH" for hit in findings
            ), *distinct_counts


@expected
def personal_data_dumps(data):
    for key, findings in group_by(hits(data, *PII_REGIONS), "repo blob_id").items():
        if (value_count := len(distinct(findings, "rule value"))) >= 5:
            line_count = len(distinct(findings, "line_num"))
            rules = sorted({hit.rule for hit in findings})
            yield *key, value_count, len(findings), line_count, rules, max(
                hit.score for hit in findings
            )


@expected
def exposure_summary(data):
    findings = [
        merge_rows(h, d)
        for d in data.documents
        for h in search(d.text, data.detection_rules)
    ]
    for key, group in group_by(findings, "source rule risk").items():
        first_hit = min(group, key=lambda hit: (hit.doc_id, hit.start_pos))
        max_score = max(hit.score for hit in group)
        yield *key, len(group), len(
            distinct(group, "doc_id")
        ), max_score, first_hit.doc_id, first_hit.fake


@expected
def finding_normalize(data):
    for record in iter_external_records(data):
        value, context = record.value, (record.context or "") if record.value else ""
        spans = [hit.span for hit in search(context, data.detection_rules)]
        starts = [i for i in range(len(context)) if context.startswith(value, i)]
        spans += [range(start, start + len(value)) for start in starts]
        numeric_match = re.fullmatch(r"[0-9]+(\.[0-9]+)?", record.confidence or "")
        required_fields = {
            "no_value": value or None,
            "no_line": record.line_num,
            "no_risk": record.risk,
        }
        yield (
            *get_fields(record, "hit_id rule line_num"),
            "REDACTED" if value else None,
            first_non_null(record.entropy, 0.0),
            first_non_null(record.score, record.risk_score, 0.0),
            record.risk,
            float(record.confidence) if numeric_match else None,
            first_non_null(record.suggestion, "No suggestion provided."),
            redact(context, spans)[0],
            next(
                (
                    problem
                    for problem, field in required_fields.items()
                    if field is None
                ),
                None,
            ),
        )


@expected
def entropy_threshold_curve(data):
    labelled = [
        r for r in iter_external_records(data) if r.value and r.is_real is not None
    ]
    for (rule,), records in group_by(labelled, "rule").items():
        for step in range(13):
            flagged = [
                record.is_real
                for record in records
                if entropy(record.value) >= step / 2
            ]
            true_positives = sum(flagged)
            actual_positives = sum(record.is_real for record in records)
            precision_recall = ratio(true_positives, len(flagged)), ratio(
                true_positives, actual_positives
            )
            yield rule, Decimal(step) / 2, len(
                flagged
            ), true_positives, *precision_recall
