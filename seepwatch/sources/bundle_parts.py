"""Executor-side bundle processing: split bundles into parts, unpack them and diff their trees."""

import itertools
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa

from seepwatch.sources.bundle_graph import CommitGraph, parse_tree_id
from seepwatch.sources.git_packs import (
    INCOMPLETE,
    InvalidBundleError,
    PackEntries,
    PackEntry,
    open_bundle,
    resolve_entries,
)

_ENTRY_FIELDS = {
    "kind": pa.string(),
    "depth": pa.int32(),
    "size": pa.int64(),
    "stream": pa.binary(),
}
# Commit and tag metadata derived from the full commit graph.
_GRAPH_FIELDS = {
    "reachable": pa.bool_(),
    "place": pa.int64(),
    "lacks_parent": pa.bool_(),
    "parent_tree": pa.string(),
}
# The first `borrowed` entries belong to earlier parts and are included only as delta bases.
PARTS_SCHEMA = pa.schema(
    {
        "repo": pa.string(),
        "part_no": pa.int32(),
        "part_count": pa.int32(),
        "trees_apart": pa.bool_(),
        "size": pa.int64(),
        "problem": pa.string(),
        "refs": pa.binary(),
        "targets": pa.list_(pa.string()),
        "borrowed": pa.int32(),
        "entries": pa.list_(pa.struct(_ENTRY_FIELDS | _GRAPH_FIELDS)),
    }
)
# In addition to git's four object types, `kind` can be:
#   bundle   the bundle's `size`, or an error in `problem`;
#   ref      a ref's `name` and the object it points to;
#   change   a path (`name`) whose entries differ between a commit and its first parent;
#   folder   a changed directory whose diff is deferred because a tree is in another part;
#   target   a ref target that is neither a commit nor a tree available in this part.
# `content` (blob data or a message) is the only column that can hold raw values.
UNPACKED_SCHEMA = pa.schema(
    {
        "repo": pa.string(),
        "kind": pa.string(),
        "object_id": pa.string(),
        "size": pa.int64(),
        "problem": pa.string(),
        "reachable": pa.bool_(),
        "place": pa.int64(),
        "name": pa.binary(),
        "old_mode": pa.string(),
        "old_id": pa.string(),
        "new_mode": pa.string(),
        "new_id": pa.string(),
        "header": pa.binary(),
        "tree": pa.binary(),
        "content": pa.binary(),
    }
)

# Size limit multiplier for trees in the first part, since they are best diffed with their commits.
TREE_ALLOWANCE = 16

_TREE_ENTRY_PATTERN = re.compile(rb"(?s)([0-7]+) ([^\x00]+)\x00(.{20})")
# Git recognizes the empty tree even when it is not stored. A null tree ID is also treated as empty.
_EMPTY_TREES = {"4b825dc642cb6eb9a060e54bf8d69288fbee4904": b"", None: b""}
_BATCH_BYTES = 8 * 1024 * 1024
_ROW_OVERHEAD = 256


def split(
    batches: Iterable[pa.RecordBatch], part_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split (`repo`, `bundle`) rows into `PARTS_SCHEMA` rows of about `part_bytes` unpacked."""
    for batch in batches:
        for repo, bundle in zip(
            batch["repo"].to_pylist(), _iter_memoryviews(batch["bundle"]), strict=True
        ):
            defaults = {"repo": repo, "part_no": 0, "size": len(bundle)}
            try:
                parts = _iter_parts(*open_bundle(bundle), part_bytes)
            except InvalidBundleError as error:
                parts = [{"problem": str(error)}]
            yield from (
                pa.RecordBatch.from_pylist([defaults | part], PARTS_SCHEMA)
                for part in parts
            )


def _iter_memoryviews(values: pa.Array) -> Iterator[memoryview]:
    """Yield a zero-copy view of each binary value (empty for null). Arrow scalars would copy."""
    values = values.cast(pa.large_binary())
    offsets, data = (
        memoryview(buffer or b"").cast("B") for buffer in values.buffers()[1:]
    )
    bounds = itertools.pairwise(offsets.cast("q")[values.offset :])
    for is_valid, (start, end) in zip(values.is_valid().to_pylist(), bounds):
        yield data[start : end if is_valid else start]


def _iter_parts(refs: bytes, entries: PackEntries, part_bytes: int) -> Iterator[dict]:
    """Yield parts lazily. The first part holds the refs and their non-commit targets."""
    commits_and_tags = itertools.takewhile(
        lambda entry: entry.kind in ("commit", "tag"), entries
    )
    try:
        graph = CommitGraph(resolve_entries(commits_and_tags), _parse_refs(refs))
    except InvalidBundleError:
        # The error is reported by the task that unpacks the corrupt entry.
        graph = CommitGraph((), {})
    starts, chains = zip(*_find_split_points(entries, part_bytes))
    trees_span_parts = any(entries[start].kind != "blob" for start in starts[1:])
    for part_no, (start, end) in enumerate(itertools.pairwise([*starts, len(entries)])):
        indices = [*chains[part_no], *range(start, end)]
        yield {
            "part_no": part_no,
            "part_count": len(starts),
            "trees_apart": trees_span_parts,
            "refs": None if part_no else refs,
            "targets": [] if part_no else sorted(graph.targets),
            "borrowed": len(chains[part_no]),
            "entries": [
                entries[index]._asdict() | graph.facts(index) for index in indices
            ],
        }


def _find_split_points(
    entries: PackEntries, part_bytes: int
) -> Iterator[tuple[int, list[int]]]:
    """Yield each part's start index and the bases it must repeat if it splits a delta chain."""
    yield 0, []
    chain = []
    chain_bytes = [0]
    used_bytes = 0
    tree_limit = TREE_ALLOWANCE * part_bytes
    for index, entry in enumerate(entries):
        del chain[entry.depth :], chain_bytes[entry.depth + 1 :]
        if (
            used_bytes
            >= (tree_limit if entry.kind == "tree" else part_bytes) + chain_bytes[-1]
        ):
            yield index, chain.copy()
            used_bytes, tree_limit = 0, part_bytes
        chain.append(index)
        chain_bytes.append(chain_bytes[-1] + entry.size)
        used_bytes += entry.size + _ROW_OVERHEAD


def _parse_refs(lines: bytes) -> dict[bytes, str]:
    return {line[41:]: line[:40].decode() for line in lines.split(b"\n")[:-1]}


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack `PARTS_SCHEMA` rows into `UNPACKED_SCHEMA` rows."""

    def iter_part_rows(part: dict) -> Iterator[dict]:
        yield {"kind": "bundle", "size": part["size"], "problem": part["problem"]}
        try:
            yield from () if part["problem"] else _unpack_part(part)
        except InvalidBundleError as error:
            yield {"kind": "bundle", "problem": str(error)}

    return _to_record_batches(
        {"repo": part["repo"]} | row
        for part in _rows(batches)
        for row in iter_part_rows(part)
    )


def compare_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Diff one directory level of `folder` rows joined with their `old_tree` and `new_tree`."""

    def diff_folder(folder: dict) -> Iterable[dict]:
        tree_ids = folder["old_id"], folder["new_id"]
        trees = (
            dict(zip(tree_ids, (folder["old_tree"], folder["new_tree"]))) | _EMPTY_TREES
        )
        if None in trees.values():
            return [{"kind": "bundle", "problem": INCOMPLETE}]
        return _diff_trees(trees, folder["object_id"], folder["name"], *tree_ids)

    return _to_record_batches(
        {"repo": folder["repo"]} | row
        for folder in _rows(batches)
        for row in diff_folder(folder)
    )


def _unpack_part(part: dict) -> Iterator[dict]:
    trees = dict(_EMPTY_TREES)
    commits_and_tags = {}
    blob_ids = set()
    objects = resolve_entries(
        PackEntry(*map(entry.get, _ENTRY_FIELDS)) for entry in part["entries"]
    )
    owned_entries = itertools.islice(
        zip(part["entries"], objects), part["borrowed"], None
    )
    for entry, (digest, kind, content) in owned_entries:
        row = {"kind": kind, "object_id": digest.hex(), "size": len(content)}
        if kind == "blob":
            blob_ids.add(row["object_id"])
            yield row | {"content": content}
        elif kind == "tree":
            trees[row["object_id"]] = content
            if part["trees_apart"]:
                yield row | {"tree": content}
        elif entry["reachable"] is not None:
            commits_and_tags[row["object_id"]] = entry, *content.partition(b"\n\n")[::2]
    for row in _iter_history_rows(part, commits_and_tags, trees):
        is_unresolved = (
            row["kind"] in ("folder", "target") and row["new_id"] not in blob_ids
        )
        if is_unresolved and part["part_count"] == 1:
            raise InvalidBundleError(INCOMPLETE)
        yield row


def _iter_history_rows(
    part: dict, commits_and_tags: Mapping[str, tuple], trees: Mapping
) -> Iterator[dict]:
    """Yield a part's refs, commits and tags, plus the changes in each reachable commit."""
    for position, (name, target) in enumerate(_parse_refs(part["refs"] or b"").items()):
        yield {"kind": "ref", "object_id": target, "name": name, "place": position}
    for commit_id, (entry, header, _) in commits_and_tags.items():
        if entry["kind"] == "commit" and entry["reachable"]:
            if entry["lacks_parent"]:
                raise InvalidBundleError(INCOMPLETE)
            yield from _diff_trees(
                trees, commit_id, b"", entry["parent_tree"], parse_tree_id(header)
            )
    for target in part["targets"]:
        if target in trees:
            yield from _diff_trees(trees, None, b"", None, target)
        else:
            yield {"kind": "target", "name": b"", "new_id": target}
    for object_id, (entry, header, message) in commits_and_tags.items():
        metadata = {name: entry[name] for name in ("kind", "reachable", "place")}
        yield {"object_id": object_id, "header": header, "content": message} | metadata


def _diff_trees(
    trees: Mapping,
    commit_id: str | None,
    root_path: bytes,
    old_tree_id: str | None,
    new_tree_id: str | None,
) -> Iterator[dict]:
    """Diff two trees. Directory paths end in a slash, so a same-named file is a separate entry."""
    stack = [(root_path, (None, old_tree_id), (None, new_tree_id))]
    while stack:
        path, (old_mode, old_id), (new_mode, new_id) = stack.pop()
        is_folder = path[-1:] in b"/"
        if is_folder and old_id == new_id:
            continue
        if is_folder and old_id in trees and new_id in trees:
            before, after = (
                set(_TREE_ENTRY_PATTERN.findall(trees[tree_id]))
                for tree_id in (old_id, new_id)
            )
            removed, added, absent = (
                _index_by_name(before - after),
                _index_by_name(after - before),
                (None, None),
            )
            stack += [
                (path + name, removed.get(name, absent), added.get(name, absent))
                for name in removed | added
            ]
        else:
            change = {
                "old_mode": old_mode,
                "old_id": old_id,
                "new_mode": new_mode,
                "new_id": new_id,
            }
            kind = "folder" if is_folder else "change"
            yield {"kind": kind, "object_id": commit_id, "name": path} | change


def _index_by_name(
    entries: Iterable[tuple[bytes, bytes, bytes]],
) -> dict[bytes, tuple[str, str]]:
    return {
        name + b"/" * (mode.lstrip(b"0") == b"40000"): (mode.decode(), digest.hex())
        for mode, name, digest in sorted(entries)
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD + len(row.get("content", row.get("tree", b"")))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, UNPACKED_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, UNPACKED_SCHEMA)
