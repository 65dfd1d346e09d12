"""Commit graph metadata for a bundle, precomputed so any task can process a subset of commits."""

import re
from array import array
from collections.abc import Iterable, Mapping

import numpy as np

_LINK_PATTERN = re.compile(rb"(?m)^(?:parent|object) ([0-9a-f]{40})$")
_NOT_FOUND = -1


def parse_tree_id(header: bytes) -> str:
    """Extract the tree ID from a commit header."""
    return header[5:45].decode(errors="replace")


class CommitGraph:
    """A graph of the commits and tags from `resolve_entries`, indexed in input order.

    The graph is stored in flat arrays, using about 100 bytes per node. `targets` holds the IDs of
    objects outside the graph that are reachable from the refs.
    """

    def __init__(self, objects: Iterable[tuple], refs: Mapping[bytes, str]) -> None:
        ids, linked_ids = bytearray(), bytearray()
        self._trees = bytearray()
        self._firsts = array("q", [0])
        for digest, _, content in objects:
            header = content.partition(b"\n\n")[0]
            ids += digest
            linked_ids += bytes.fromhex(
                b"".join(_LINK_PATTERN.findall(header)).decode()
            )
            self._trees += parse_tree_id(header).encode("ascii", "replace").ljust(40)
            self._firsts.append(len(linked_ids) // 20)
        # Model the refs as links from a virtual root node, where the traversal starts.
        count = len(ids) // 20
        linked_ids += bytes.fromhex("".join(refs.values()))
        self._firsts.append(len(linked_ids) // 20)
        self._links = _find_indices(
            np.frombuffer(ids, "S20"), np.frombuffer(linked_ids, "S20")
        )

        self._reached = bytearray(count)
        self.targets = set()
        stack = array("q", [count])
        while stack:
            for link in self._links_of(stack.pop()):
                if (target := self._links[link]) == _NOT_FOUND:
                    self.targets.add(linked_ids[20 * link : 20 * link + 20].hex())
                elif not self._reached[target]:
                    self._reached[target] = True
                    stack.append(target)
        self._originals = _find_indices(*[np.frombuffer(ids, "S20")] * 2)
        ref_indices = dict(zip(refs, self._links[self._firsts[count] :], strict=True))
        self._places = self._main_line(ref_indices.get(b"HEAD", _NOT_FOUND))

    def facts(self, index: int) -> dict:
        """Return an object's graph metadata, or `{}` if it is a duplicate or not in the graph."""
        if index >= len(self._reached) or self._originals[index] != index:
            return {}
        parents = [self._links[i] for i in self._links_of(index)]
        position = self._places[index]
        parent_trees = (
            self._trees[40 * parent : 40 * parent + 40].decode() for parent in parents
        )
        return {
            "reachable": bool(self._reached[index]),
            "place": None if position == _NOT_FOUND else position,
            "lacks_parent": _NOT_FOUND in parents,
            "parent_tree": next(parent_trees, None),
        }

    def _links_of(self, index: int) -> range:
        return range(self._firsts[index], self._firsts[index + 1])

    def _main_line(self, index: int) -> array:
        first_parent_chain = array("q")
        positions = array("q", [_NOT_FOUND]) * len(self._reached)
        while index != _NOT_FOUND:
            first_parent_chain.append(index)
            index = next(
                (self._links[link] for link in self._links_of(index)), _NOT_FOUND
            )
        for position, commit in enumerate(reversed(first_parent_chain)):
            positions[commit] = position
        return positions


def _find_indices(ids: np.ndarray, lookup_ids: np.ndarray) -> memoryview:
    """Return the first index in `ids` of each lookup ID, or `_NOT_FOUND` if it is absent."""
    if not len(ids):
        return np.full(len(lookup_ids), _NOT_FOUND).data
    sort_order = np.argsort(ids, kind="stable")
    candidates = sort_order[
        np.searchsorted(ids, lookup_ids, sorter=sort_order) % len(ids)
    ]
    return np.where(ids[candidates] == lookup_ids, candidates, _NOT_FOUND).data
