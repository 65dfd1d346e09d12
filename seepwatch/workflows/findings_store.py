"""A findings table that is updated incrementally as rules change and commits arrive."""

from pyspark.sql import DataFrame

from seepwatch.functions.batches import small_batches
from seepwatch.functions.masks import Mask
from seepwatch.functions.sql import is_one_of
from seepwatch.operators.detection import (
    OBJECT_KEY,
    find_hits,
    find_object_hits,
    scannable_text,
)
from seepwatch.operators.history import (
    ATTRIBUTION,
    HIT_COLUMNS,
    VERSION_KEY,
    with_commit_attribution,
    get_changed_files,
    filter_history_objects,
)
from seepwatch.operators.joins import skew_join
from seepwatch.rules import RuleSet
from seepwatch.sinks.tables import BatchTable
from seepwatch.sources.tables import Tables
from seepwatch.storage import materialize

# Credentials have too much entropy to brute-force from a hash. PII does not, so it is not hashed.
_FINGERPRINT_EXPR = "if(rule_group = 'secret', fingerprint, NULL) AS fingerprint"

_VERSION_COLUMNS = [*VERSION_KEY, "blob_id", *ATTRIBUTION]


class FindingsStore:
    """Masked findings for the history in `tables`, stored with the rules that produced them.

    `from_log` marks findings from commits ingested from logs rather than from that history.
    Logged file versions are also stored, so rules added later cover versions with no findings.
    """

    def __init__(self, tables: Tables, folder: str, mask: Mask) -> None:
        self.tables = tables
        self.mask = mask
        self.table = BatchTable(tables.spark, f"{folder}/stored_findings")
        self.logged = BatchTable(tables.spark, f"{folder}/logged_versions")

    def read(self) -> DataFrame:
        """Return a snapshot of the current findings, unaffected by later writes."""
        return self.table.read()

    def rules(self) -> RuleSet:
        """Return the rules that produced the stored findings."""
        return RuleSet.from_records(self.table.notes()["rules"])

    def create_if_absent(self, rules: RuleSet) -> None:
        """Scan the full stored history if the findings table does not exist yet."""
        if not self.table.exists():
            objects = filter_history_objects(self.tables.contents, self.tables.changes)
            findings = self._findings(self._history_versions(), objects, rules)
            with small_batches(self.tables.spark):
                self.table.replace(findings, notes={"rules": rules.to_records()})

    def apply_rules(self, rules: RuleSet) -> None:
        """Atomically update the findings to match a new rule set.

        An edited rule is treated as removed and re-added. Only added rules run against all objects.
        Objects they match are then fully rescanned, because the context of existing findings would
        expose the new hit. Removed rules are still used for masking during that rescan.
        """
        old_rules = self.rules()
        added_rules = rules.where(lambda rule: rule not in old_rules)
        removed_rules = old_rules.where(lambda rule: rule not in rules)
        if not added_rules and not removed_rules:
            return
        findings = self.read().where(f"NOT {is_one_of('rule', removed_rules.names)}")
        if added_rules:
            masking_rules = RuleSet(
                [
                    *rules,
                    *removed_rules.where(lambda rule: rule.rule not in rules.names),
                ]
            )
            versions = self._history_versions().unionByName(self._logged_versions())
            rescan_findings = self._findings(
                versions, self._objects_hit_by(added_rules), masking_rules
            )
            with small_batches(self.tables.spark):
                updated_findings = materialize(
                    rescan_findings.where(is_one_of("rule", rules.names))
                )
            updated_versions = updated_findings.selectExpr(*VERSION_KEY).distinct()
            findings = findings.join(
                updated_versions, VERSION_KEY, "left_anti"
            ).unionByName(updated_findings)
        self.table.replace(findings, notes={"rules": rules.to_records()})

    def add_logged(self, versions: DataFrame) -> None:
        """Scan logged file versions and append their findings, skipping versions already stored."""
        new_versions = materialize(
            versions.join(self._logged_versions(), VERSION_KEY, "left_anti").selectExpr(
                *_VERSION_COLUMNS, "true AS from_log"
            )
        )
        objects = self.tables.objects_for(new_versions)
        self.table.append_if_any(self._findings(new_versions, objects, self.rules()))
        self.logged.append_if_any(new_versions)

    def _history_versions(self) -> DataFrame:
        versions = with_commit_attribution(
            get_changed_files(self.tables.changes), self.tables.commits
        )
        return versions.selectExpr(*_VERSION_COLUMNS, "false AS from_log")

    def _logged_versions(self) -> DataFrame:
        """Return the logged file versions that have already been scanned.

        Findings are written first, so after an interrupted run some versions may appear only there.
        """
        hit_versions = (
            self.read().where("from_log").selectExpr(*_VERSION_COLUMNS, "from_log")
        )
        return (
            hit_versions.union(self.logged.read())
            if self.logged.exists()
            else hit_versions
        ).distinct()

    def _findings(
        self, versions: DataFrame, objects: DataFrame, rules: RuleSet
    ) -> DataFrame:
        hits = find_object_hits(
            objects, rules, *HIT_COLUMNS, _FINGERPRINT_EXPR, mask=self.mask
        )
        return skew_join(versions, hits, OBJECT_KEY).selectExpr(
            *VERSION_KEY,
            *HIT_COLUMNS,
            *ATTRIBUTION,
            "blob_id",
            "fingerprint",
            "from_log",
        )

    def _objects_hit_by(self, rules: RuleSet) -> DataFrame:
        objects = self.tables.contents
        scanned_objects = find_hits(scannable_text(objects), rules)
        return scanned_objects.where("size(hits) > 0").selectExpr(*objects.columns)
