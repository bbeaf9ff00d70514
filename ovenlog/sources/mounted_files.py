"""Executor-side file I/O for listing, reading and archiving a local or mounted drop folder."""

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import chain, count, filterfalse, islice
from urllib.parse import unquote

import pyarrow as pa

from ovenlog.session import register_pickle_by_value

register_pickle_by_value(__name__)

ESCAPED_FOLDER = "_escaped"
# Spark skips names starting with "_" or ".", cannot open names with a colon, and treats the other characters as globs.
UNREADABLE_NAME_PATTERN = re.compile(r"^[_.]|[:*?\[\]{}\\]")

LISTING_SCHEMA = pa.schema(
    [
        ("name", pa.string()),
        ("is_directory", pa.bool_()),
        ("modified_ms", pa.int64()),
        ("size", pa.int64()),
    ]
)
CONTENT_SCHEMA = "name string, modified_ms bigint, size bigint, lines array<binary>"
ENTRIES_PER_BATCH = 10_000
BYTES_PER_BATCH = 4 * 2**20

# Match Hadoop's listing, which skips its own checksum files and undecodable names.
_IGNORED_NAME_PATTERN = re.compile(r"(?s)\A\..*\.crc\Z|[\ud800-\udfff]")
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def get_escaped_path(drop_dir: str, name: str) -> str:
    """Return the percent-encoded path a file is moved to when Spark cannot open it by its original name."""
    escaped_name = UNREADABLE_NAME_PATTERN.sub(
        lambda match: f"%{ord(match[0]):02X}", name.replace("%", "%25")
    )
    return f"{drop_dir}/{ESCAPED_FOLDER}/{escaped_name}"


def iter_archive_paths(archive_dir: str, folder: str, name: str) -> Iterator[str]:
    """Yield candidate archive paths for a file. Callers use the first one that does not exist."""
    candidates = chain([folder], (f"{folder}.{copy_no}" for copy_no in count(2)))
    return (f"{archive_dir}/{candidate}/{name}" for candidate in candidates)


def has_more_entries_than(drop_dir: str, n_entries: int) -> bool:
    """Return True if the folder has more than ``n_entries`` entries, scanning only as far as needed."""
    return any(islice(_scan_entries(drop_dir), n_entries, None))


def list_shares(
    drop_dir: str, n_shares: int, shares: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield metadata for the entries whose names hash to one of the shard ids in ``shares``."""
    shard_ids = {shard_id for batch in shares for shard_id in batch["id"].to_pylist()}

    def iter_entry_metadata() -> Iterator[tuple]:
        for name, entry in _scan_entries(drop_dir):
            is_in_shard = (
                zlib.crc32(name.encode(errors="replace")) % n_shares in shard_ids
            )
            if (
                is_in_shard
                and not _IGNORED_NAME_PATTERN.search(name)
                and entry.path == _path_of(drop_dir, name)
            ):
                with suppress(FileNotFoundError):
                    yield name, entry.is_dir(), _get_modified_ms(
                        entry.stat()
                    ), entry.stat().st_size

    entries = iter_entry_metadata()
    while page := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*page))), LISTING_SCHEMA)


def read_small_files(
    drop_dir: str, max_bytes: int, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read each file into one row, splitting lines like Spark's text reader. Files over ``max_bytes`` get null lines.

    Modification time and size are taken after reading, so a file modified in the meantime does not match its listing.
    """
    column_types = {
        "name": pa.string(),
        "modified_ms": pa.int64(),
        "size": pa.int64(),
        "lines": pa.list_(pa.binary()),
    }
    for batch in files:
        rows, n_bytes = [], 0
        for row_no, name in enumerate(batch["file_path"].to_pylist(), 1):
            with suppress(FileNotFoundError), open(
                _path_of(drop_dir, name), "rb", buffering=0
            ) as file:
                is_small = os.fstat(file.fileno()).st_size <= max_bytes
                content = file.read() if is_small else b""
                lines = content.splitlines() if content != _BYTE_ORDER_MARK else []
                lines[:1] = [
                    first_line.removeprefix(_BYTE_ORDER_MARK)
                    for first_line in lines[:1]
                ]
                file_stat = os.fstat(file.fileno())
                rows.append(
                    (
                        name,
                        _get_modified_ms(file_stat),
                        file_stat.st_size,
                        lines if is_small else None,
                    )
                )
                n_bytes += len(content)
            if rows and (n_bytes >= BYTES_PER_BATCH or row_no == batch.num_rows):
                yield pa.record_batch(
                    list(map(list, zip(*rows))), pa.schema(column_types)
                )
                rows, n_bytes = [], 0


def archive_files(
    drop_dir: str, archive_dir: str, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Archive only files unchanged since listing, so a retried task does not move a newer upload."""
    for file in chain.from_iterable(batch.to_pylist() for batch in files):
        path = _path_of(drop_dir, file["name"])
        try:
            file_stat = os.stat(path)
        except FileNotFoundError:
            continue
        if (_get_modified_ms(file_stat), file_stat.st_size) == (
            file["modified_ms"],
            file["size"],
        ):
            candidate_paths = iter_archive_paths(
                archive_dir, str(file["file_id"]), file["archive_name"]
            )
            archive_path = next(filterfalse(os.path.lexists, candidate_paths))
            os.makedirs(os.path.dirname(archive_path), exist_ok=True)
            os.rename(path, archive_path)
            if os.path.exists(_get_checksum_path(path)):
                os.rename(_get_checksum_path(path), _get_checksum_path(archive_path))
    return iter(())


def _scan_entries(drop_dir: str) -> Iterator[tuple[str, os.DirEntry]]:
    with suppress(FileNotFoundError), os.scandir(
        f"{drop_dir}/{ESCAPED_FOLDER}"
    ) as escaped_entries:
        yield from ((unquote(entry.name), entry) for entry in escaped_entries)
    with os.scandir(drop_dir) as top_level_entries:
        yield from ((entry.name, entry) for entry in top_level_entries)


def _path_of(drop_dir: str, name: str) -> str:
    is_escaped = UNREADABLE_NAME_PATTERN.search(name) and os.path.exists(
        get_escaped_path(drop_dir, name)
    )
    return get_escaped_path(drop_dir, name) if is_escaped else f"{drop_dir}/{name}"


def _get_checksum_path(path: str) -> str:
    folder, name = os.path.split(path)
    return f"{folder}/.{name}.crc"


def _get_modified_ms(file_stat: os.stat_result) -> int:
    return file_stat.st_mtime_ns // 1_000_000
