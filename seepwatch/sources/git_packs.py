"""The bundle and pack formats of git, read inside tasks without git and without a disk."""

import hashlib
import re
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

NO_BUNDLE = "no_bundle"
DAMAGED = "damaged"
INCOMPLETE = "incomplete"

# The type numbers of a pack's entries, in the order in which they are listed.
_OBJECT_TYPES = {1: "commit", 4: "tag", 2: "tree", 3: "blob"}
_OFFSET_DELTA, _ID_DELTA = 6, 7
_SIGNATURE = b"# v2 git bundle\n"
_HEADER_PATTERN = re.compile(rb"((?:-?[0-9a-f]{40}[^\n]*\n)*)\n(?=PACK)")
_INFLATE_CHUNK_BYTES = 1 << 12
_NO_ENTRY = -1


class InvalidBundleError(ValueError):
    """A bundle that cannot be read in full. Its argument names the problem."""


class PackEntry(NamedTuple):
    """An object of `size` bytes as a compressed `stream`: whole at `depth` 0, and else a delta."""

    kind: str
    depth: int
    size: int
    stream: bytes


class PackEntries(Sequence[PackEntry]):
    """The entries of a pack: commits, tags, trees and then blobs, each family by family.

    A family is a whole object and, depth first, all deltas that build on it. So a delta's base is
    the last entry before it that is one less deep. A delta without a base is left out. An entry
    is kept as a few numbers in flat arrays, and its bytes stay in the pack.
    """

    def __init__(self, pack: memoryview) -> None:
        self._pack = pack
        self._offsets = array("q", [12])
        self._starts = array("q")
        self._sizes = array("q")
        self._order = array("i")
        self._depths = array("i")
        self._kinds = bytearray()
        self._list_families(*self._index())

    def __len__(self) -> int:
        return len(self._order)

    def __getitem__(self, place: int) -> PackEntry:
        number = self._order[place]
        # Arrow never frees a view that it has converted, and that would pin the whole pack.
        stream = bytes(self._pack[self._starts[number] : self._offsets[number + 1]])
        return PackEntry(
            _OBJECT_TYPES[self._kinds[place]],
            self._depths[place],
            self._sizes[number],
            stream,
        )

    def _index(self) -> tuple[array, array, dict, dict]:
        """Chain the entries that share a base, or are whole and of one kind, each to its elder.

        The chains start from the number of a base, from its id, and from a kind.
        """
        pack, offsets = self._pack, self._offsets
        elders = array("i")
        by_number = array("i")
        by_id = {}
        by_kind = {}
        for number in range(int.from_bytes(pack[8:12])):
            offset, elder = offsets[-1], _NO_ENTRY
            kind = pack[offset] >> 4 & 7
            start = _read_varint(pack, offset)[1]
            if kind == _OFFSET_DELTA:
                distance = -1
                digits = pack[start : _read_varint(pack, start)[1]]
                for byte in digits:
                    distance = distance + 1 << 7 | byte & 0x7F
                base = bisect_left(offsets, offset - distance)
                start = start + len(digits)
                if distance and offsets[base] == offset - distance:
                    elder, by_number[base] = by_number[base], number
            elif kind == _ID_DELTA:
                base_id = bytes(pack[start : start + 20])
                start = start + 20
                elder, by_id[base_id] = by_id.get(base_id, _NO_ENTRY), number
            elif kind in _OBJECT_TYPES:
                elder, by_kind[kind] = by_kind.get(kind, _NO_ENTRY), number
            else:
                raise InvalidBundleError(DAMAGED)
            data, end = _inflate(pack, start)
            size = (
                len(data)
                if kind in _OBJECT_TYPES
                else _read_varint(data, _read_varint(data, 0)[1])[0]
            )
            self._sizes.append(size)
            self._starts.append(start)
            offsets.append(end)
            elders.append(elder)
            by_number.append(_NO_ENTRY)
        if offsets[-1] != len(pack):
            raise InvalidBundleError(DAMAGED)
        return elders, by_number, by_id, by_kind

    def _list_families(
        self, elders: array, by_number: array, by_id: dict, by_kind: dict
    ) -> None:
        """Objects are restored here only for as long as a delta still waits for its base's id."""
        chain: list[bytes] = []
        for kind in _OBJECT_TYPES:
            pending = [(by_kind.get(kind, _NO_ENTRY), 0)]
            while pending:
                number, depth = pending.pop()
                if number == _NO_ENTRY:
                    continue
                self._order.append(number)
                self._depths.append(depth)
                self._kinds.append(kind)
                pending += [(elders[number], depth), (by_number[number], depth + 1)]
                if by_id:
                    pending.append(
                        (
                            by_id.pop(_resolve_entry(self[-1], chain), _NO_ENTRY),
                            depth + 1,
                        )
                    )


def open_bundle(bundle: memoryview) -> tuple[bytes, PackEntries]:
    """A bundle's lines of refs, and its entries."""
    if bundle[: len(_SIGNATURE)] != _SIGNATURE:
        raise InvalidBundleError(NO_BUNDLE)
    if not (header := _HEADER_PATTERN.match(bundle, len(_SIGNATURE))):
        raise InvalidBundleError(DAMAGED)
    pack = bundle[header.end() : -20]
    if hashlib.sha1(pack).digest() != bundle[-20:]:
        raise InvalidBundleError(DAMAGED)
    try:
        entries = PackEntries(pack)
    except (zlib.error, LookupError, OverflowError) as error:
        raise InvalidBundleError(DAMAGED) from error
    if re.search(rb"(?m)^-", header[1]):
        raise InvalidBundleError(INCOMPLETE)
    if len(entries) < int.from_bytes(pack[8:12]):
        raise InvalidBundleError(DAMAGED)
    return header[1], entries


def resolve_entries(entries: Iterable[PackEntry]) -> Iterator[tuple[bytes, str, bytes]]:
    """The id, kind and content of entries in family order. Only one chain of bases is held."""
    chain: list[bytes] = []
    try:
        for entry in entries:
            yield _resolve_entry(entry, chain), entry.kind, chain[-1]
    except LookupError as error:
        raise InvalidBundleError(DAMAGED) from error


def _resolve_entry(entry: PackEntry, chain: list[bytes]) -> bytes:
    """Put an entry's content at the end of the chain of its bases, and return its id."""
    content = zlib.decompress(entry.stream)
    if entry.depth:
        content = _apply_delta(chain[entry.depth - 1], content)
    chain[entry.depth :] = [content]
    return hashlib.sha1(
        b"%s %d\0%s" % (entry.kind.encode(), len(content), content)
    ).digest()


def _read_varint(data: bytes | memoryview, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
        if data[position - 1] < 0x80:
            return value, position


def _inflate(pack: memoryview, position: int) -> tuple[bytes, int]:
    """What the compressed stream at a position holds, and where it ends."""
    stream, parts = zlib.decompressobj(), []
    while not stream.eof:
        if not (step := pack[position : position + _INFLATE_CHUNK_BYTES]):
            raise InvalidBundleError(DAMAGED)
        parts.append(stream.decompress(step))
        position += len(step)
    return b"".join(parts), position - len(stream.unused_data)


def _apply_delta(base: bytes, delta: bytes) -> bytes:
    """Follow a delta's instructions, which copy from the base or insert the bytes after them."""
    base_size, position = _read_varint(delta, 0)
    size, position = _read_varint(delta, position)
    result = bytearray()
    while position < len(delta):
        instruction = delta[position]
        position = position + 1
        if instruction < 0x80:
            result += delta[position : position + instruction]
            position += instruction
            continue
        # Each bit says whether a byte is given: four of the offset, then three of the length.
        given = 0
        for place in range(7):
            if instruction >> place & 1:
                given = given | delta[position] << 8 * place
                position = position + 1
        length, start = divmod(given, 1 << 32)
        result += base[start : start + (length or 0x10000)]
    if (base_size, size) != (len(base), len(result)):
        raise InvalidBundleError(DAMAGED)
    return bytes(result)
