"""Seeded random test tables that cover edge cases.

All credentials, numbers, addresses and malformed text in this file are synthetic test data.
"""

import datetime
import json
import random

from seepwatch.default_rules import DEFAULT_RULES

ACCESS_KEYS = [
    "AKIA" + suffix for suffix in ("ABCDEFGH12345678", "Q" * 16, "ZYXW9876ZYXW9876")
]
HOST_TOKEN = "ghp_" + "aB3dE5gH7jK9mN1pQ2sT4vW6yZ8cF0iLoRuX"
KEY_BODY = "MIIEvQ1BADANBgkqhkiG9w0BAQEFAASCzKcwggSj+x7/T2u5"
KEY_START, KEY_END = (f"-----{word} TEST PRIVATE KEY-----" for word in ("BEGIN", "END"))
HEX = "0123456789abcdef" * 2 + "01234567"
CARD = "4242424242424242"
IBAN = "GB82WEST12345698765432"
EMAIL = "ada@host.example"

RAW_SENSITIVE_VALUES = [*ACCESS_KEYS, HOST_TOKEN, KEY_BODY, EMAIL, IBAN]

RULES = [
    *DEFAULT_RULES.to_records(),
    {
        "rule": "it's a ${pin}",
        "rule_group": "secret",
        "pattern": r"\b(pin)=(pin|[0-9]{2})?;",
        "value_group": 2,
        "base_score": 9.5,
        "confidence": 0.125,
        "keywords": [None, "PIN="],
        "suggestion": "Don't \\ keep it.",
    },
    {
        "rule": "no_keywords",
        "rule_group": "eu",
        "pattern": "é+😀",
        "value_group": 0,
        "base_score": 2.5,
        "confidence": 1.0,
        "keywords": [],
        "suggestion": "",
    },
]

LINES = [
    "",
    " ",
    "plain line",
    "Plain line",
    "﻿mark \0 nul � kept",
    *[f"😀 key = {key}" for key in ACCESS_KEYS],
    f"{ACCESS_KEYS[0]}{ACCESS_KEYS[1]} touch",
    f"auth {HOST_TOKEN} and {EMAIL}, again {EMAIL}",
    f'TOKEN = "{HEX}"',
    f"digest {HEX}",
    f"{KEY_START}\n{KEY_BODY}\n{KEY_END} then {EMAIL}",
    f"x {KEY_START}\n{KEY_BODY[::-1]}\n{KEY_END}",
    f"card {CARD} {CARD[:-1]}3 {CARD}42",
    f"iban {IBAN} {IBAN[:-1]}3",
    "host 10.0.0.1 10.0.0.256 1.2.3.4.5.6.7.8",
    "phone +1 (555) 555-0100 ssn 900-12-3456\rcarriage",
    "pin=pin; pin=; spin=12; pin=12; éé😀",
    "é" * 190 + ACCESS_KEYS[2] + " across the cut",
    "a@b.example b@b.example c@b.example A@b.example d@b.example",
]
PATHS = [
    ".env",
    "a.PY",
    "A.py",
    "dir.d/plain",
    "x y/é😀.txt",
    'q"|`\t.md',
    "end.",
    "tests/k.pem",
]
AUTHORS = [None, "", "Zoë", "a|b", "Ada"]
REPOS = [
    "o/a",
    "o/A",
    "o/b",
    "p/é",
    "p/😀",
    "solo",
    "../escape",
    "q/fork",
    "q/fork-of-fork",
]
UPDATED_AT_VALUES = [
    None,
    "soon",
    "2025-03-01",
    "2025-03-01T10:00",
    "2025-03-02T01:02:03.5+02:00",
]
START_TIME = datetime.datetime(2025, 3, 1, tzinfo=datetime.UTC)


def build(seed):
    """Generate all tables as shuffled lists of rows, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        **_random_histories(rng),
        "search_responses": [_random_response(rng, index) for index in range(90)],
        "scan_attempts": [_random_attempt(rng, scan_id) for scan_id in range(160)],
        "scan_timings": [_random_timing(rng) for _ in range(200)],
    }
    tables["detector_hits"] = [
        _record(rng, n, tables["repo_commits"]) for n in range(150)
    ]
    tables = {
        name: rows + rng.sample(rows, len(rows) // 5) for name, rows in tables.items()
    }
    statuses = [None, "validated", "Hasn't yet validated"]
    tables |= {
        "detection_rules": list(RULES),
        "report_files": _random_archive(rng),
        "documents": [
            (n, rng.choice([None, "", _random_text(rng)]), rng.choice(AUTHORS))
            for n in range(60)
        ],
        "target_repos": [
            (
                ordinal,
                rng.choice([*REPOS, "no/history"]),
                _random_url(rng, 8),
                rng.choice(statuses),
            )
            for ordinal in rng.sample(range(-5, 10**12), 17)
        ],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _random_text(rng):
    lines = rng.choices(LINES, k=rng.randint(1, 5)) + [KEY_START, EMAIL] * (
        rng.random() < 0.1
    )
    text = "\n".join(lines) + rng.choice(["", "\n", "\n\n", "\r"])
    return text.replace("\n", "\r\n") if rng.random() < 0.2 else text


def _random_object(rng, repo, blob_id):
    content = _random_text(rng).encode()
    offset = rng.randrange(len(content) + 1)
    invalid_utf8 = (
        content[:offset]
        + rng.choice([b"\xff", b"\xe2\x82", b"\xed\xa0\x80"])
        + content[offset:]
    )
    rewritten = (
        "".join(f"line {rng.randrange(150)}\n" for _ in range(200)).encode() + content
    )
    content = rng.choice(
        [content] * 8 + [invalid_utf8, rewritten, rewritten, b"", b"\xff", None]
    )
    size = rng.choice([len(content or b"")] * 8 + [0, -3, 10_239, 5 * 1024**3])
    return repo, blob_id, rng.choice(["blob"] * 12 + ["commit", "Blob"]), size, content


def _random_date(rng):
    timestamp = START_TIME - datetime.timedelta(hours=rng.randrange(3000))
    formatted = timestamp.strftime("%Y-%m-%dT%H:%M:%S")
    edge_cases = [
        None,
        "",
        formatted,
        f"{formatted}Z\n",
        "2023-02-30T00:00:00Z",
        "0000-00-00T00:00:00Z",
    ]
    return rng.choice(
        [f"{formatted}Z", f"{formatted}-05:30"] * 8
        + ["1970-01-01T00:00:00+01:00", *edge_cases]
    )


def _random_histories(rng):
    commits, changes, objects, branches, logs = [], [], [], [], []
    statuses = ["A", "M", "M", "M", "D", "T", "R100", "R087", "R050", "C075", "m", ""]
    for repo_index, repo in enumerate(REPOS):
        first_id = repo_index * 40 if repo_index < 6 else 180 + repo_index * 3
        commit_ids = [
            f"c{n:03}"
            for n in rng.sample(range(first_id, first_id + 30), rng.randint(4, 30))
        ]
        blob_ids = [f"b{n}" for n in range(12)]
        objects += [_random_object(rng, repo, blob_id) for blob_id in blob_ids[1:]]
        for position, commit_id in enumerate(commit_ids):
            parents = commit_ids[max(position - rng.randint(1, 3), 0) : position][:1]
            parents += rng.choices(
                [*commit_ids[:position], None, "gone"], k=rng.choice([0, 0, 1, 2])
            )
            parents += [rng.choice(commit_ids)] * (rng.random() < 0.03)
            sequence = rng.choice([(position // 2 - 3) * 30_000] * 4 + [None])
            if rng.random() < 0.95 and repo != "solo":
                attribution = rng.choice(AUTHORS), _random_date(rng)
                commits.append((repo, commit_id, sequence, parents, *attribution))
            for path in rng.sample(PATHS, rng.choice([0, 0, 1, 2, 4])):
                status = rng.choice(statuses)
                old_path = (
                    rng.choice([*PATHS, None]) if status[:1] in ("R", "C") else None
                )
                blob_id = rng.choice([*blob_ids, None])
                changes.append(
                    (repo, commit_id, path, rng.randrange(3), status, old_path, blob_id)
                )
        listing = [
            "  origin/main",
            "  origin/main",
            "\torigin/é\r",
            " \t",
            "  a -> b",
            "\x0b",
        ]
        branches += [
            (
                repo,
                line_no,
                rng.choice(listing),
                rng.choice([*commit_ids, None, "gone"]),
            )
            for line_no in range(rng.randrange(7))
        ]
        logs += _random_log(rng, repo, commit_ids, objects)
    logs += [
        ("only/noise", 0, "warning: nothing"),
        *_random_log(rng, "only/logged", [], objects),
    ]
    return {
        "repo_commits": commits,
        "file_changes": changes,
        "git_objects": list({row[:2]: row for row in objects}.values()),
        "branch_lines": branches,
        "log_lines": logs,
    }


def _random_log(rng, repo, known_commit_ids, objects):
    quoted_to_path = {
        '"x y/\\303\\251\\360\\237\\230\\200.txt"': "x y/é😀.txt",
        '"q\\"|`\\t.md"': 'q"|`\t.md',
        '"bad\\377\\\\é"': "bad\\é",
        '"': '"',
        ".env": ".env",
        "a.PY": "a.PY",
    }
    commit_ids = ["n1", "n2", "n3", "n4", *known_commit_ids[:2]]
    objects += [
        _random_object(rng, repo, f"{c}:{p}")
        for c in commit_ids
        for p in list(quoted_to_path.values())[:5]
    ]
    rows = []
    for line_no in sorted(rng.sample(range(-70_000, 400_000), 30)):
        date, (old, new) = (_random_date(rng) or "").strip(), rng.sample(
            list(quoted_to_path), 2
        )
        header = f"COMMIT|{rng.choice(commit_ids)}|{rng.choice(AUTHORS[1:])}|{date}"
        changes = [f"{status}\t{new}" for status in ("A", "M", "M", "D", "T", "")]
        renames_and_copies = [
            f"R090\t{old}\t{new}",
            f"C100\t{old}\t{new}",
            f"R100\t{old}\t{old}\t{new}",
        ]
        noise = ["", "warning: odd", "COMMIT|short|x", "COMMIT|a\tb", "A\t"]
        line = rng.choice([header] * 4 + changes + renames_and_copies + noise)
        rows.append((repo, line_no, line + rng.choice(["", "", "\r", " \t"])))
    return rows


def _random_url(rng, num_ids):
    return (
        f"https://forge.example/{rng.choice('rR')}{rng.randrange(num_ids)}"
        + rng.choice(["", ".git", ".git", ".GIT//", ".git.git", ".git\n"])
    )


def _maybe_corrupt_json(rng, document):
    text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    malformed = [
        None,
        "",
        text[:-1],
        f"noise\n{text}",
        f"{text} noise",
        text * 2,
        f"{text},{text}",
    ]
    wrong_format = [
        f"[{text}]",
        f"{text}]",
        "null",
        "7",
        "{}",
        "{'items': []}",
        '{"items": NaN}',
    ]
    return rng.choice([text] * 40 + [f" {text}\n"] * 4 + malformed + wrong_format)


def _random_fields(rng, **choices):
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.93
    }


def _random_response(rng, index):
    def make_item():
        return _random_fields(
            rng,
            full_name=[*REPOS, "x/Web-API", "x/clİ", None],
            clone_url=[_random_url(rng, 60)],
            description=[None, "", 'a TOOL "and" library\n', "Backend"],
            language=[None, "Go", "GO", "É", "Unknown"],
            stargazers_count=[None, 0, 9, 10, 999, 1000, "many", 1.5, True, [1]],
            updated_at=UPDATED_AT_VALUES,
        )

    items = [
        rng.choice([make_item()] * 20 + [None, 3, "x"])
        for _ in range(rng.choice([0, 3, 60]))
    ]
    body = _maybe_corrupt_json(
        rng, {"items": rng.choice([items] * 12 + [None, {}, json.dumps(items)])}
    )
    query = rng.choice(
        ["language:go", "language:ruby", "language:Go", "api", "web", "other"]
    )
    fetched_at = START_TIME + datetime.timedelta(hours=rng.randrange(9))
    return index * 7 % 90, fetched_at, query, rng.choice([200] * 10 + [403, None]), body


def _random_timestamp(rng):
    hours = datetime.timedelta(hours=rng.choice([0, 0, 1, 2, 23.999]))
    return (
        START_TIME
        + datetime.timedelta(days=rng.choice([-2, -1, 0, 2, 7, 9, 23, 30, 31]))
        + hours
    )


def _random_attempt(rng, scan_id):
    def make_finding():
        return _random_fields(
            rng,
            rule=["email", "a|b"],
            filepath=[*PATHS[4:6], "new\r\nline", None],
            line_num=[1, 1, None, "Unknown", 2.5],
            match=[EMAIL, "`x`", None, HOST_TOKEN],
            entropy=[1, 2.5, None],
            score=[7, 0.25, 2.45, "NaN"],
            risk=["HIGH", "", None],
            confidence=[0.125, 1.005, "Unknown", {}],
            suggestion=["Fix it.", "", None, "two\n</details>\n### lines"],
            context=[None, "", _random_text(rng), "### heading\n```\n</details>\n"],
            commit_id=[None, "é😀3456789"],
            commit_author=AUTHORS,
            commit_date=[_random_date(rng)],
        )

    findings = [
        rng.choice([make_finding()] * 15 + [None, 1])
        for _ in range(rng.choice([0, 2, 6]))
    ]
    output = _random_fields(
        rng,
        findings=[findings] * 8 + [None, "[1]", findings * 2],
        files_scanned=[rng.randrange(500)] * 6 + [0, "many", None],
        scan_duration_seconds=[rng.randrange(10**6) / 1000] * 5
        + [1.005, 0, 1e-7, "slow"],
    )
    return (
        scan_id,
        rng.randrange(40),
        rng.randrange(3),
        rng.choice(REPOS),
        _random_url(rng, 2),
        _random_timestamp(rng),
        _random_timestamp(rng),
        rng.choice(["ok"] * 12 + ["failed", "timeout", "OK"]),
        rng.choice(["exited"] * 12 + ["timeout", "error", None]),
        rng.choice(["3", "007", "Unknown", "-1", "3\n", "٣", None]),
        rng.choice(["9.8M\t/tmp/x\n", "1.1G\t.", "12K", "\tx", "", None]),
        _maybe_corrupt_json(rng, output),
    )


def _random_timing(rng):
    seconds = rng.choice([0, 0, 0.005, 10, 3500, 3500.000001, 3510, 7010, 9000])
    timestamp = rng.choice(
        [START_TIME + datetime.timedelta(seconds=seconds)] * 9 + [None]
    )
    step = rng.choice(["scan_start", "scan_end"] * 3 + ["clone_start", "Scan_end"])
    return rng.randrange(70), step, timestamp, START_TIME


def _record(rng, record_id, commits):
    values = [None, "", "aa", "é😀", EMAIL, ACCESS_KEYS[0], "(.*"]
    hit = _random_fields(
        rng,
        rule=[None, "", "key"],
        type=[None, "old"],
        match=values,
        secret=values,
        line_num=[None, 0, 4],
        entropy=[None, 1.5],
        score=[None, 0.0, 3.0],
        risk_score=[None, 2.0],
        risk=[None, "HIGH", "high"],
        confidence=[None, "0.5", "1", ".5", "1e3", "Unknown"],
        suggestion=[None, ""],
        context=[None, "", "aaa baab é😀é😀 (.*", _random_text(rng), _random_text(rng)],
    )
    repo, commit_id = rng.choice(commits)[:2]
    timestamp = START_TIME + datetime.timedelta(
        minutes=rng.choice([0, 29.99, 30, 59, 60, 200])
    )
    reported_commit_id = rng.choice([commit_id] * 4 + [None, "gone"])
    location = rng.choice([repo] * 9 + ["solo"]), reported_commit_id, rng.choice(PATHS)
    return record_id, *location, timestamp, hit, rng.choice([None, True, False])


def _random_archive(rng):
    report_lines = [
        *["### o/a", "### ", "###x", " ### indented", "**URL:** u", "**URL:** "],
        *["---", "", "\r### x"],
        *[
            f"- **{label}:** {value}"
            for label in ("Files Scanned", "Findings")
            for value in "37"
        ],
        *["- **Branches:** Unknown", "- **Branches:** 2"],
        *["- **Findings:** 1,000", "- **Size:** 9K"],
        *[f"- **Duration:** {value}" for value in ("0s", "1.005s", "2.", "3.s", "4s ")],
        *["<details><summary>", "<details>", "</details>", "```", "```", "``` "],
        *[
            f"#### Finding: {title}"
            for title in ("r in `p`", "a in `b` in `c`d`", "cut in `p")
        ]
        * 2,
        *["| **Risk** | HIGH |", "| **Risk** |  |"],
        *["| **Author** | a | b |", "| **Commit** | HEAD |"],
        *[
            "| **Score** | 7.5 |",
            "| **Score** | high |",
            "| **Line** | 12 |",
            "| **Line** | 1",
        ],
        *[
            "| **Obfuscated Match** | ``x`` |",
            "| **Obfuscated Match** | bare |",
            "a ### b",
        ],
    ]
    days = ["2025-02-20", "2025-02-23", "2025-02-27", "2025-02-28", "2025-02-30"]
    ledger_lines = [
        *[
            f"| {day} | 1 | {file_count} | 0 | 0.005s |"
            for day in days
            for file_count in (3, 7)
        ],
        *[
            "| 2025-02-27 | 0 | 0 | 0 | 0s |",
            "| 2025-03-02 | 0 | 0 | 0 | 9s |",
            "|---|",
            "",
        ],
        *["| 2025-02-10 | 1 | 1 | 1 | 1s | ", " | 2025-02-11 | 1 | 1 | 1 | 1s |"],
    ]
    names = [
        f"{kind}-Report-{day}.md" for kind in ("Daily", "Cumulative") for day in days
    ]
    names += [
        "daily_summary.md",
        "Daily-Report-2025-02-28.md.bak",
        "daily-report-2025-02-28.md",
    ]
    files = []
    for folder in [
        "",
        "one",
        "One",
        "é/nested",
        "../out",
        "two words",
        "_hidden",
        "x",
        "y",
    ]:
        for name in rng.sample(names, 9):
            line_pool, max_lines = (
                (ledger_lines, 8) if name == "daily_summary.md" else (report_lines, 250)
            )
            lines = rng.choices(
                line_pool, k=rng.choice([0, max_lines, max_lines, max_lines])
            )
            files.append((folder, name, rng.choice(["\n", "\r\n"]).join(lines)))
    return files
