"""Tests for pattern-based and novelty-based secret detection. All credentials are synthetic."""

import base64
import hashlib
import json
import random
import re
import string
from pathlib import Path
from statistics import mean

import pyspark
from seepwatch.llm.novelty import NoveltyScorer
from seepwatch.llm.secret_scan import MIN_NOVELTY, SecretScanner, find_secrets
from tests.llm.support import (
    documents,
    collect_by_key,
    with_conflicting_columns,
    write_table,
)
from tests.support import collect_rows

TOKEN = "q7Zk2VxP9mLw4TbN8sRj3HdY"
ASSIGNMENT_PATTERN = r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"


def find_pattern_matches(text):
    text = text or ""
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    candidates = [(0, *m.span(), 8) for m in assignments if len(m[2]) >= 8]
    candidates += [(1, *m.span(), 16) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    candidates += [(2, *m.span(), 32) for m in re.finditer("[0-9a-f]+", text)]
    matches = sorted(
        (start, kind, end)
        for kind, start, end, min_length in candidates
        if end - start >= min_length
    )
    return [
        f"{('assign', 'access', 'hex')[kind]}:{start}:{end}"
        for start, kind, end in matches
    ]


def find_novel_values(spark, texts):
    rows_by_id = collect_by_key(find_secrets(documents(spark, texts)))
    return [
        [
            text[s["start"] : s["end"]]
            for s in rows_by_id[n]["secrets"]
            if s["kind"] == "novel"
        ]
        for n, text in enumerate(texts)
    ]


def masked(spark, texts):
    rows_by_id = collect_by_key(find_secrets(documents(spark, texts), mask="#"))
    return {text: rows_by_id[n]["redacted"] or text for n, text in enumerate(texts)}


def random_string(rng, length, alphabet=string.ascii_letters + string.digits):
    return "".join(rng.choices(alphabet, k=length))


def test_only_incompressible_strings_in_sensitive_contexts_are_novel(spark):
    expected = {
        f"Authorization: Bearer {TOKEN}": [TOKEN],
        f"signing_key = '{TOKEN}'; check(signing_key, '{TOKEN}')": [TOKEN, TOKEN],
        f"postgres://admin:{TOKEN}@db.example.com/main": [TOKEN],
        f"😀 ghp_{TOKEN}": [f"ghp_{TOKEN}"],
        f"token = {TOKEN}": [],
        f"the video is called {TOKEN}": [],
        f"no key here\n{TOKEN}": [],
        "Authorization: Bearer Your-Secret-Key-123456": [],
        "key = getAuthenticationToken()": [],
        "class ZygmuntQuoxWhiffle: pass\nkey = ZygmuntQuoxWhiffle2()": [],
    }
    assert dict(zip(expected, find_novel_values(spark, list(expected)))) == expected


def test_redacts_entire_private_key_across_formats(spark):
    lines = base64.encodebytes(random.Random(0).randbytes(1375)).decode().split()
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0F1E2D3C4B5A6978", ""]
    expected = {
        f"{begin}\nyour key goes here\n{end}": None,
        f"strip('{begin}', '{end}')": None,
    }
    for key in (
        [begin, *lines, end],
        [begin, *headers, *lines, end],
        [begin, *headers, *lines],
    ):
        expected["\n".join([*key, "And so on."])] = "#\nAnd so on."
        expected[json.dumps({"pem": "\r\n".join(key), "n": 1})] = '{"pem": "#", "n": 1}'
        expected['pem = "' + '\\n" +\n    "'.join(key) + '";'] = 'pem = "#";'
    expected[f"-----BEGIN PRIVATE KEY-----\n{TOKEN}\n{TOKEN[::-1]}\n"] = "#\n"
    assert masked(spark, expected) == {
        text: redacted or text for text, redacted in expected.items()
    }


def test_redacts_values_regardless_of_distance_from_key(spark):
    rng = random.Random(0)
    templates = [
        'api_keys = ["#", "#", "#"]',
        f"signing_key{' ' * 400}= #",
        f"signing_key{' ' * 400}#",
        "signing_key:\n  #\nnext: 1",
        "credentials:\n- #\n- #",
        'KEYS = (\n    "#",\n    "#",\n)',
        f"tokens: [{'null, ' * 5000}#]",
        '<privateKey>#</privateKey> setProperty("dbpassword", "#")',
    ]
    expected = {
        re.sub("#", lambda _: "".join(rng.sample(TOKEN, 24)), template): template
        for template in templates
    }
    assert masked(spark, expected) == expected


def test_does_not_redact_prose_or_identifiers(spark):
    texts = [
        "Turkey borders Bosnia-Herzegovina no more",
        "The key: Schleswig-Holstein and Bosnia-Herzegovina agree.",
        f"The monkey: {TOKEN}, by the author: {TOKEN[::-1]}",
        "def load(key=keyConverter, session: SparkSession = None)",
        'conf.set("session.timeZone", "America/Los_Angeles")',
        f"key: 1\nchecksum: {TOKEN}",
    ]
    assert masked(spark, texts) == {text: text for text in texts}


def test_redacts_all_occurrences_unless_value_is_an_identifier(spark):
    expected = {
        "password = hunter2hunter2\nlogin(hunter2hunter2)": "password = #\nlogin(#)",
        'use correcthorse as password = "correcthorse"': 'use # as password = "#"',
        f"x{TOKEN}x\nBearer {TOKEN}": "x#x\nBearer #",
        "token: Optional[str]\nname: Optional[str]": "token: #[str]\nname: Optional[str]",
    }
    assert masked(spark, expected) == expected


def test_config_scan_matches_brute_force_scoring_of_sensitive_values(spark):
    rng, scorer = random.Random(1), NoveltyScorer()
    sensitive_by_key = {
        "signing_key": True,
        "sessionId": True,
        "X-Auth": True,
        "hockey": False,
        "id": False,
    }
    words = "Bucket Region Frobnicate Quux Default Zebra".split()

    def make_value():
        return rng.choice(
            [random_string(rng, rng.randrange(12, 30)), "".join(rng.sample(words, 3))]
        )

    texts, expected = [], []
    for _ in range(150):
        entries = [
            (key, [make_value() for _ in range(rng.randrange(1, 4))])
            for key in sensitive_by_key
        ]
        text = "".join(f"{key} = {', '.join(values)}\n" for key, values in entries)
        novel_values = []
        for match in re.finditer(r"\w{12,}", text):
            key = text[: match.start()].rpartition("\n")[2].split()[0]
            blanked_text = text.replace(match[0], " " * len(match[0]))
            context = f"{blanked_text[match.end() :]} {blanked_text[: match.start()]}"
            has_mixed_chars = (
                sum(
                    bool(re.search(pattern, match[0]))
                    for pattern in ("[0-9]", "[a-z]", ".[A-Z]")
                )
                > 1
            )
            if (
                sensitive_by_key[key]
                and has_mixed_chars
                and scorer.novelty(match[0], context) >= MIN_NOVELTY
            ):
                novel_values.append(match[0])
        texts.append(text)
        expected.append(novel_values)
    assert find_novel_values(spark, texts) == expected
    assert sum(map(len, expected)) > 300


def test_injected_secret_recall_and_false_positive_rate_on_real_code():
    rng = random.Random(2)
    scanner = SecretScanner(NoveltyScorer())
    sources = [
        path.read_text() for path in sorted(Path(pyspark.__file__).parent.rglob("*.py"))
    ]
    false_positives = [
        s for text in sources for s in scanner.secrets(text) if s.kind == "novel"
    ]
    assert len(false_positives) < sum(map(len, sources)) / 1_000_000

    templates = [
        "SIGNING_KEY = '{}'",
        "Authorization: Bearer {}",
        "mysql://root:{}@db/x",
        "--pass {}",
    ]
    templates += [
        '{{"clientKey": "{}"}}',
        "credentials:\n  {}",
        "login(ghp_{})",
        "Cookie: sid={};",
    ]
    alphabets = (
        string.ascii_letters,
        string.ascii_lowercase,
        string.ascii_uppercase,
        "abcdef",
    )
    detected = []
    for source in rng.choices(sources, k=1000):
        secret = random_string(
            rng, rng.choice([12, 16, 24, 40, 64]), rng.choice(alphabets) + string.digits
        )
        text = f"{source[800:2000]}\n{rng.choice(templates).format(secret)}\n{source[2000:3000]}"
        detected.append(
            any(secret in text[s.start : s.end] for s in scanner.secrets(text))
        )
    assert mean(detected) >= 0.95


def test_nearly_all_random_strings_are_novel():
    rng, scorer = random.Random(0), NoveltyScorer()
    for alphabet in ("0123456789ABCDEF", string.ascii_letters + string.digits + "+/"):
        for length in (12, 20, 32, 64, 100, 1000):
            values = ["".join(rng.choices(alphabet, k=length)) for _ in range(200)]
            assert (
                sum(scorer.novelty(value, "key = load()") >= 0.9 for value in values)
                >= 196
            )


def test_redaction_handles_edge_case_rows(spark):
    overlapping = f"token = x{'0a' * 16}y and AKIA{'B' * 16}."
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, overlapping),
        (None, overlapping),
        (3, f"{long_text}pwd {TOKEN}"),
    ]
    result = find_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets", "redacted"),
        mask="#",
    )
    assert collect_rows(result.select("redacted")) == [
        (None,),
        (None,),
        ("token = # and #.",),
        ("token = # and #.",),
        (f"{long_text}pwd #",),
    ]
    assert find_secrets(documents(spark, [])).count() == 0
