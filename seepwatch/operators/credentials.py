"""Track credentials, identified by rule and fingerprint, across commits and repositories."""

from pyspark.sql import DataFrame

from seepwatch.functions.sql import exprs
from seepwatch.operators.detection import OBJECT_KEY
from seepwatch.operators.history import with_commit_attribution, get_changed_files
from seepwatch.operators.joins import skew_join
from seepwatch.operators.mainline import (
    MAIN_LINE_ORDER,
    PATH_TIMELINE,
    get_head_snapshot,
    get_main_line_commits,
    get_path_events,
)
from seepwatch.operators.ordering import Timeline, last_per_key
from seepwatch.storage import materialize

CREDENTIAL_KEY = ["repo", "rule", "fingerprint"]

_CREDENTIAL_TIMELINE = Timeline(by=CREDENTIAL_KEY, order=MAIN_LINE_ORDER)


def build_secret_inventory(
    commits: DataFrame, changes: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return counts, the first commit and presence at HEAD for each repository and credential.

    `hits` has one row per occurrence of a credential in an object. File versions and files at HEAD
    are unioned before the join so that objects are scanned only once.
    """
    versions = with_commit_attribution(get_changed_files(changes), commits)
    head_objects = (
        get_head_snapshot(commits, changes).selectExpr(*OBJECT_KEY).distinct()
    )
    nulls_last_key = "struct(commit_ts IS NULL, commit_ts, commit_id, commit_author)"
    return (
        versions.unionByName(head_objects, allowMissingColumns=True)
        .transform(skew_join, hits, OBJECT_KEY)
        .groupBy(*CREDENTIAL_KEY)
        .agg(
            *exprs(
                "count(commit_id) AS finding_count",
                "count(DISTINCT commit_id) AS commit_count",
                "count(DISTINCT filepath) AS path_count",
                f"min(if(commit_id IS NULL, NULL, {nulls_last_key})) AS earliest",
                "bool_or(commit_id IS NULL) AS at_head",
            )
        )
        .where("finding_count > 0")
        .selectExpr(
            "* EXCEPT (earliest, at_head)",
            "earliest.commit_id AS first_commit",
            "earliest.commit_ts AS first_seen_at",
            "earliest.commit_author AS first_author",
            "at_head",
        )
    )


def compute_secret_lifetimes(
    commits: DataFrame, changes: DataFrame, credentials: DataFrame
) -> DataFrame:
    """Return each credential's exposure episodes: continuous periods of presence on the main line.

    To avoid building a snapshot per commit, each path event counts +1 for the credentials in its
    new object and -1 for those in the old one. An episode lasts while the running sum is positive.
    """
    events = materialize(get_path_events(commits, changes).drop("status", "old_path"))
    deltas = materialize(
        PATH_TIMELINE.carry_forward(
            events, "struct(blob_id)", "before", inclusive=False
        )
        .selectExpr(
            "repo",
            *MAIN_LINE_ORDER,
            "stack(2, blob_id, 1, before.blob_id, -1) AS (blob_id, sign)",
        )
        .transform(skew_join, credentials, OBJECT_KEY)
        .groupBy(*CREDENTIAL_KEY, *MAIN_LINE_ORDER)
        .agg(*exprs("sum(sign) AS delta"))
        .where("delta <> 0")
    )
    transitions = _CREDENTIAL_TIMELINE.running_sum(deltas, "delta", "files").where(
        "files IN (0, delta)"
    )
    attributed = materialize(with_commit_attribution(transitions, commits))
    return (
        _CREDENTIAL_TIMELINE.running_sum(attributed, "int(files > 0)", "episode_no")
        .groupBy(*CREDENTIAL_KEY, "episode_no")
        .agg(
            *exprs(
                "max(if(files > 0, commit_id, NULL)) AS introduced_commit",
                "max(if(files = 0, commit_id, NULL)) AS removed_commit",
                """max(if(files = 0, unix_seconds(commit_ts), NULL))
                    - max(if(files > 0, unix_seconds(commit_ts), NULL)) AS seconds""",
            )
        )
        .selectExpr(
            *CREDENTIAL_KEY,
            "int(episode_no) AS episode_no",
            "introduced_commit",
            "removed_commit",
            "if(seconds >= 0, seconds, NULL) AS exposed_seconds",
        )
    )


def find_reused_secrets(credentials: DataFrame) -> DataFrame:
    """Return credentials found in multiple repositories, with repo, owner and object counts."""
    return (
        credentials.groupBy(*CREDENTIAL_KEY)
        .count()
        .groupBy("rule", "fingerprint")
        .agg(
            *exprs(
                "count(*) AS repo_count",
                "count(DISTINCT substring_index(repo, '/', 1)) AS owner_count",
                "sum(count) AS object_count",
                "min(repo) AS first_repo",
            )
        )
        .where("repo_count > 1")
    )


def trace_secret_spread(inventory: DataFrame) -> DataFrame:
    """Return the origin and remaining exposure of each shared credential, per repository.

    The origin is the credential's earliest commit across all repositories. A repository with a
    different first commit is marked as a copy; forks share the origin commit. `other_heads` counts
    the other repositories that still have it at HEAD, where it stays exposed even if removed here.
    """
    entries = materialize(inventory)
    nulls_last_key = "struct(first_seen_at IS NULL, first_seen_at, first_commit)"
    shared_credentials = (
        entries.groupBy("rule", "fingerprint")
        .agg(
            *exprs(
                "count(*) AS repos",
                "count_if(at_head) AS heads",
                f"min({nulls_last_key}) AS origin",
            )
        )
        .where("repos > 1")
    )
    return skew_join(entries, shared_credentials, ["rule", "fingerprint"]).selectExpr(
        *CREDENTIAL_KEY,
        "origin.first_commit AS origin_commit",
        "first_commit <> origin.first_commit AS is_copy",
        "unix_seconds(first_seen_at) - unix_seconds(origin.first_seen_at) AS seconds_after_origin",
        "at_head",
        "heads - int(at_head) AS other_heads",
    )


def estimate_exposure_survival(episodes: DataFrame, commits: DataFrame) -> DataFrame:
    """Estimate the survival curve of exposure episodes per rule, in days until removal.

    Averaging only closed episodes would underestimate exposure, since the longest are still open.
    This uses the Kaplan-Meier (1958) estimator, right-censoring open episodes at their repository's
    last main-line commit. Episodes with unparseable or out-of-order dates are excluded.
    """
    heads = last_per_key(get_main_line_commits(commits), ["repo"], MAIN_LINE_ORDER)
    censor_times = with_commit_attribution(heads, commits).selectExpr(
        "repo", "commit_ts AS observed_until"
    )
    episode_starts = with_commit_attribution(
        episodes.withColumnRenamed("introduced_commit", "commit_id"), commits
    )
    duration_seconds = """if(removed_commit IS NULL,
        unix_seconds(observed_until) - unix_seconds(commit_ts), exposed_seconds)"""
    # Window partitions stay small: after aggregation, each rule has one row per duration in days.
    duration_window = "OVER (PARTITION BY rule ORDER BY days {})"
    return (
        skew_join(episode_starts, censor_times, "repo")
        .where(f"{duration_seconds} >= 0")
        .groupBy("rule", *exprs(f"int({duration_seconds} DIV 86400) AS days"))
        .agg(*exprs("count(*) AS episodes", "count(removed_commit) AS removed"))
        .selectExpr(
            "rule",
            "days",
            f"sum(episodes) {duration_window.format('DESC')} AS at_risk",
            "removed",
        )
        .where("removed > 0")
        .selectExpr(
            "*",
            f"""if(removed = at_risk, 0,
                exp(sum(ln(1 - removed / at_risk)) {duration_window.format("ASC")})) AS share_remaining""",
        )
    )
