"""Reference implementations for secret lifetimes, secret propagation and finding summaries."""

import datetime
from collections import Counter

from tests.plain import catalog
from tests.plain.data import (
    parse_commit_time,
    distinct,
    expected,
    group_by,
    group_by_shared_items,
    lower,
    get_fields,
    ratio,
)
from tests.plain.history import (
    commits,
    findings,
    scan_changes,
    is_branch,
    live_files,
    replay_history,
    scan_counts,
    versions,
)
from tests.plain.text import hits, get_git_object, iter_external_records


def secrets(data):
    return [finding for finding in findings(data) if finding.rule_group == "secret"]


def iter_ancestor_levels(data, repo, commit_id):
    """Yield a commit and its known ancestors breadth-first, one set per level, without repeats."""
    visited, level = set(), {commit_id}
    while level := {c for c in level - visited if (repo, c) in commits(data)}:
        yield level
        visited |= level
        level = {parent for c in level for parent in commits(data)[repo, c].parent_ids}


@expected
def secret_inventory(data):
    head_keys = distinct(scan_changes(data, live_files(data)), "repo rule fingerprint")
    for key, group in group_by(secrets(data), "repo rule fingerprint").items():
        first = min(group, key=lambda f: (f.time is None, f.time, f.commit_id))
        counts = (
            len(group),
            len(distinct(group, "commit_id")),
            len(distinct(group, "filepath")),
        )
        yield *key, *counts, first.commit_id, first.time, first.commit_author, key in head_keys


@expected
def secret_lifetimes(data):
    episodes, active_by_repo = {}, {}
    for commit, _, _, tree in replay_history(data):
        tree_hits = [
            hit for change in tree.values() for hit in get_git_object(data, change).hits
        ]
        current = distinct(
            [hit for hit in tree_hits if hit.rule_group == "secret"],
            "repo rule fingerprint",
        )
        previous, active_by_repo[commit.repo] = (
            active_by_repo.get(commit.repo, set()),
            current,
        )
        for key in current - previous:
            episodes.setdefault(key, []).append([commit, None])
        for key in previous - current:
            episodes[key][-1][1] = commit
    for key, spans in episodes.items():
        for episode_no, (added_in, removed_in) in enumerate(spans, 1):
            start = parse_commit_time(added_in.commit_date)
            end = removed_in and parse_commit_time(removed_in.commit_date)
            seconds = (
                int((end - start).total_seconds())
                if start and end and end >= start
                else None
            )
            yield *key, episode_no, added_in.commit_id, removed_in and removed_in.commit_id, seconds


@expected
def exposure_survival(data):
    heads = {commit.repo: commit.commit_id for commit, *_ in replay_history(data)}
    episodes_by_rule = {}
    for repo, rule, _, _, added_in, removed_in, _ in secret_lifetimes(data):
        endpoints = (
            commits(data)[repo, commit_id]
            for commit_id in (added_in, removed_in or heads[repo])
        )
        start, end = (parse_commit_time(commit.commit_date) for commit in endpoints)
        if start and end and end >= start:
            episodes_by_rule.setdefault(rule, []).append(
                ((end - start).days, removed_in is not None)
            )
    for rule, episodes in episodes_by_rule.items():
        survival = 1.0
        for days in sorted({days for days, ended in episodes if ended}):
            at_risk = sum(age >= days for age, _ in episodes)
            removed = episodes.count((days, True))
            survival *= 1 - removed / at_risk
            yield rule, days, at_risk, removed, survival


@expected
def secret_spread(data):
    for entries in group_by(secret_inventory(data), lambda entry: entry[1:3]).values():
        first_exposures = [
            (time is None, time, commit) for *_, commit, time, _, _ in entries
        ]
        _, origin_time, origin_commit = min(first_exposures)
        for *key, _, _, _, commit, time, _, at_head in (
            entries if len(entries) > 1 else ()
        ):
            lag = int((time - origin_time).total_seconds()) if time else None
            other_repos_at_head = sum(
                entry[-1] for entry in entries if entry[0] != key[0]
            )
            yield *key, origin_commit, commit != origin_commit, lag, at_head, other_repos_at_head


@expected
def secret_reuse(data):
    for key, group in group_by(hits(data, "secret"), "rule fingerprint").items():
        if len(repos := {hit.repo for hit in group}) > 1:
            owners = {repo.split("/")[0] for repo in repos}
            yield *key, len(repos), len(owners), len(
                distinct(group, "repo blob_id")
            ), min(repos)


@expected
def secret_sharing_clusters(data):
    by_repo = group_by(hits(data, "secret"), lambda hit: hit.repo)
    return group_by_shared_items(
        {repo: distinct(repo_hits, "rule value") for repo, repo_hits in by_repo.items()}
    )


@expected
def history_rewrite_scope(data):
    leak_commits = distinct(secrets(data), "repo commit_id")
    for repo, commit_id in commits(data):
        for distance, level in enumerate(iter_ancestor_levels(data, repo, commit_id)):
            if leaks := [
                ancestor for ancestor in level if (repo, ancestor) in leak_commits
            ]:
                yield repo, commit_id, distance, min(leaks)
                break


@expected
def branch_exposure(data):
    leaks_by_commit = group_by(secrets(data), "repo commit_id")
    for row in filter(is_branch, data.branch_lines):
        reachable = set().union(*iter_ancestor_levels(data, row.repo, row.tip_commit))
        leaks = [
            finding
            for commit_id in reachable
            for finding in leaks_by_commit[row.repo, commit_id]
        ]
        counts = (
            len(reachable),
            len(distinct(leaks, "commit_id")),
            len(distinct(leaks, "rule value")),
        )
        yield row.repo, row.line_no, row.line.strip(" \t\r\n"), *counts


@expected
def language_exposure(data):
    latest_metadata = {
        item.name: (item.language, item.stars) for item in catalog.items(data)
    }
    high_risk_repos = {
        finding.repo for finding in findings(data) if finding.risk == "HIGH"
    }
    rows = []
    for repo, file_count, *_, finding_count, _ in scan_counts(data):
        language, stars = latest_metadata.get(repo, (None, None))
        language = "unknown" if language is None else lower(language)
        bands = ("low", "mid", "high")
        band = "unknown" if stars is None else bands[(stars >= 10) + (stars >= 1000)]
        rows += [
            (language, name, 1, repo in high_risk_repos, file_count, finding_count)
            for name in (band, "all")
        ]
    for key, group in group_by(rows, lambda row: row[:2]).items():
        repo_count, high_risk_count, file_count, finding_count = (
            sum(row[column] for row in group) for column in range(2, 6)
        )
        yield *key, repo_count, high_risk_count, file_count, finding_count, ratio(
            1000 * finding_count, file_count
        )


@expected
def exposure_trends(data):
    exposures = group_by(
        [finding for finding in findings(data) if finding.time], "repo rule value"
    )
    first_exposures = [min(group, key=lambda f: f.time) for group in exposures.values()]
    monthly = dict(
        group_by(first_exposures, lambda f: (f.rule, f.time.date().replace(day=1)))
    )
    for (rule, month), current in monthly.items():
        running_total = sum(
            len(monthly[r, m]) for r, m in monthly if r == rule and m <= month
        )
        previous = monthly.get(
            (rule, (month - datetime.timedelta(days=1)).replace(day=1)), []
        )
        yield rule, month, len(current), len(
            distinct(current, "repo")
        ), running_total, len(current) - len(previous)


@expected
def file_type_hotspots(data):
    def get_extension(change):
        name = change.filepath.split("/")[-1]
        return lower(name.split(".")[-1]) if "." in name else ""

    for extension, changes in group_by(versions(data), get_extension).items():
        leaking_count = sum(
            bool(get_git_object(data, change).hits) for change in changes
        )
        rule_counts = Counter(finding.rule for finding in scan_changes(data, changes))
        top_rule = min(
            rule_counts, key=lambda rule: (-rule_counts[rule], rule), default=None
        )
        yield extension, len(changes), leaking_count, leaking_count / len(
            changes
        ), rule_counts.total(), top_rule


@expected
def frequent_leak_files(data):
    name_counts = Counter(finding.filepath.split("/")[-1] for finding in secrets(data))
    total = name_counts.total()
    return [
        (name, count, total)
        for name, count in name_counts.items()
        if 100 * count >= total
    ]


@expected
def remediation_queue(data):
    rows = []
    for (repo,), repo_findings in group_by(
        scan_changes(data, live_files(data)), "repo"
    ).items():
        deduped = [group[0] for group in group_by(repo_findings, "rule value").values()]
        credential_count = sum(
            finding.rule_group in ("secret", "deep") for finding in deduped
        )
        high_risk_count = sum(f.risk == "HIGH" for f in deduped)
        total_score = sum(f.score for f in deduped)
        counts_by_path = Counter(
            path for path, _, _ in distinct(repo_findings, "filepath rule value")
        )
        top_file = min(counts_by_path, key=lambda path: (-counts_by_path[path], path))
        rows.append(
            (
                repo,
                credential_count,
                len(deduped) - credential_count,
                high_risk_count,
                total_score,
                top_file,
            )
        )
    rows.sort(key=lambda row: (-row[3], -row[4], row[0]))
    return [(row[0], position, *row[1:]) for position, row in enumerate(rows, 1)]


@expected
def detector_agreement(data):
    external = group_by(
        [r for r in iter_external_records(data) if r.value], "repo filepath value"
    )
    internal = group_by(findings(data), "repo filepath value")
    pair_counts = Counter()
    confirmed_counts = Counter()
    for key in list(external | internal):
        for external_rule in {record.rule for record in external[key]} or {None}:
            for internal_rule in {finding.rule for finding in internal[key]} or {None}:
                pair_counts[external_rule, internal_rule] += 1
                confirmed_counts[external_rule, internal_rule] += (
                    external_rule,
                    True,
                ) in distinct(external[key], "rule is_real")
    return [
        (*pair, count, confirmed_counts[pair]) for pair, count in pair_counts.items()
    ]


@expected
def finding_triage(data):
    labelled = [
        record for record in iter_external_records(data) if record.is_real is not None
    ]
    labelled.sort(key=lambda record: (record.reported_at, record.hit_id))
    verdicts = {
        get_fields(record, "repo filepath value"): record for record in labelled
    }
    for finding in findings(data):
        verdict = verdicts.get(get_fields(finding, "repo filepath value"))
        triage = (
            ("confirmed" if verdict.is_real else "dismissed") if verdict else "open"
        )
        fields = get_fields(
            finding, "repo commit_id filepath rule start_pos line_num risk"
        )
        yield *fields, triage, verdict and verdict.hit_id
