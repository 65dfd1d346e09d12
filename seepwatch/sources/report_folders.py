"""Read folders of Markdown reports line by line, so large reports can be split across tasks."""

from pyspark.sql import DataFrame, SparkSession

from seepwatch import storage
from seepwatch.functions.markdown import LEDGER_FILE
from seepwatch.functions.sql import exprs, literal
from seepwatch.functions.text import (
    decode_utf8,
    file_name,
    unescape_path,
    strip_carriage_return,
)
from seepwatch.operators.joins import skew_join
from seepwatch.operators.ordering import Timeline
from seepwatch.sources.report_archive import (
    FINDING_HEADING,
    REPORT_KEY,
    SECTION_KEY,
    Reports,
)

_LINE_ORDER = ["split", "line_no"]
_LINE_POSITION_EXPR = f"struct({', '.join(_LINE_ORDER)})"
_CONCAT_LINES_EXPR = f"array_join(sort_array(collect_list(struct({_LINE_POSITION_EXPR}, line))).line, '\\n') || '\\n'"
_OPENS = "startswith(line, '<details>')"
_CLOSES = "startswith(line, '</details>')"
_IS_SECTION_HEADING = "startswith(line, '### ')"
_IS_METADATA_LINE = "startswith(line, '**URL:** ') OR startswith(line, '- **')"


def read_reports(spark: SparkSession, path: str, glob_pattern: str) -> "ReportLines":
    """Read the reports under `path` matching a glob. `folder` is relative, and empty at the root."""
    lines = spark.read.text(
        path, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return ReportLines(
        lines.selectExpr(
            *_path_columns(
                spark, path, "url_decode(replace(_metadata.file_path, '+', '%2B'))"
            ),
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_no",
            f"{decode_utf8('binary(value)')} AS raw_line",
        )
    )


def read_ledgers(spark: SparkSession, path: str) -> DataFrame:
    """Read the `content` of each `folder`'s ledger under `path`.

    Ledgers are read whole because their size is bounded by the number of days they cover.
    """
    return (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True, pathGlobFilter=LEDGER_FILE)
        .selectExpr(
            _path_columns(spark, path, "path")[0],
            f"{decode_utf8('content')} AS content",
        )
    )


def _path_columns(spark: SparkSession, root: str, path_expr: str) -> list[str]:
    relative_path = (
        f"substr({path_expr}, {len(storage.qualify_path(spark, root).rstrip('/')) + 2})"
    )
    folder = f"substr({relative_path}, 1, length({relative_path}) - length({file_name(path_expr)}) - 1)"
    return [
        f"{unescape_path(folder)} AS folder",
        f"{file_name(path_expr)} AS file_name",
    ]


class ReportLines(Reports):
    """Reports stored as one `raw_line` per row, ordered by `split` and `line_no`.

    Parsing a line depends on the preceding lines. Each file split is processed independently; the
    only state carried to the next is the running counts and whether a block or code fence is open.
    """

    def summaries(self) -> DataFrame:
        line_filter = (
            f"{_OPENS} OR {_CLOSES} OR {_IS_SECTION_HEADING} OR {_IS_METADATA_LINE}"
        )
        return (
            self._in_sections(line_filter)
            .where("NOT in_block")
            .groupBy(*SECTION_KEY)
            .agg(*exprs(f"{_CONCAT_LINES_EXPR} AS summary"))
        )

    def findings(self) -> DataFrame:
        heading_pattern = literal(f"(?dm)\\A{FINDING_HEADING}")
        block_lines = storage.materialize(self._in_sections().where("in_block"))
        with_fence_counts = _build_timeline("block").running_sum(
            block_lines, "int(line = '```')", "fences"
        )
        flagged_lines = with_fence_counts.selectExpr(
            "*", f"fences % 2 = 0 AND line RLIKE {heading_pattern} AS heads"
        )
        return (
            _build_timeline("section_pos")
            .running_sum(flagged_lines, "int(heads)", "finding_no")
            .where("finding_no > 0")
            .groupBy(*SECTION_KEY, "block", "finding_no")
            .agg(
                *exprs(
                    f"{_CONCAT_LINES_EXPR} AS finding", "bool_or(heads) AS has_heading"
                )
            )
            .where("has_heading")
            .selectExpr(*SECTION_KEY, "int(finding_no - 1) AS finding_pos", "finding")
        )

    def bodies(self) -> DataFrame:
        # Line numbers are nondeterministic across reads until the rows are materialized.
        lines = storage.materialize(self.rows)
        body_starts = (
            ReportLines(lines)
            ._in_sections(f"{_OPENS} OR {_CLOSES} OR {_IS_SECTION_HEADING}")
            .groupBy(*REPORT_KEY)
            .agg(*exprs(f"min({_LINE_POSITION_EXPR}) AS first_place"))
        )
        return (
            skew_join(lines, body_starts, REPORT_KEY)
            .where(f"{_LINE_POSITION_EXPR} >= first_place")
            .selectExpr(
                *REPORT_KEY,
                f"{_LINE_POSITION_EXPR} AS place",
                "raw_line || '\\n' AS text",
            )
        )

    def _in_sections(self, line_filter: str = "true") -> DataFrame:
        """Return section lines matching `line_filter`, with `section_pos` and an `in_block` flag.

        `block` is the running count of closed detail blocks.
        """
        line_expr = f"{strip_carriage_return('raw_line')} AS line"
        lines = self.rows.selectExpr(*REPORT_KEY, *_LINE_ORDER, line_expr).where(
            line_filter
        )
        in_block_expr = f"if({_OPENS} OR {_CLOSES}, {_OPENS}, NULL)"
        flagged_lines = _build_timeline().carry_forward(
            storage.materialize(lines), in_block_expr, "in_block"
        )
        # Pack both counters into one running sum: blocks in the high 32 bits, sections in the low.
        counts_expr = f"int(NOT in_block AND {_IS_SECTION_HEADING}) + shiftleft(bigint({_CLOSES}), 32)"
        return (
            _build_timeline()
            .running_sum(
                flagged_lines.fillna({"in_block": False}), counts_expr, "counts"
            )
            .selectExpr(
                "* EXCEPT (counts)",
                f"int(counts % {1 << 32}) AS section_pos",
                "shiftright(counts, 32) AS block",
            )
            .where("section_pos > 0")
        )


def _build_timeline(*partition_columns: str) -> Timeline:
    return Timeline([*REPORT_KEY, *partition_columns], _LINE_ORDER, stretch="split")
