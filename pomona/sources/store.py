"""File stores behind one small interface: folder trees and buckets.

A store lists its keys page by page, opens one for reading and writes one. It is
sent to tasks as it is and connects there; credentials come from the environment.
"""

from __future__ import annotations

import importlib.util
import json
import re
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

PAGE = 1000  # keys in one page of a listing
_RUNS = ("09", "AZ", "az")


def open_store(uri: str):
    """The ``pyarrow`` file system of a URI and the path inside it.

    Accepts local paths, ``file:/`` and ``file:///``, ``hdfs://``, and buckets as
    ``s3://``, ``s3a://`` or ``s3n://``. Credentials come from the environment.
    """
    import pyarrow.fs as pafs

    local = re.match(r"file:/+(?=[^/])", uri)
    if local:
        uri = "/" + uri[local.end():]
    fs, root = pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
    return fs, root.rstrip("/")


class FolderStore:
    """A folder tree on a local disk, a shared mount or HDFS. Folders are keys ending in '/'."""

    def __init__(self, uri: str):
        self.root = uri.rstrip("/")
        self.uri = f"file://{self.root}" if uri.startswith("/") else self.root
        self._parts = f".parts-{uuid.uuid4().hex}"

    @cached_property
    def _place(self):
        return open_store(self.root)

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "_place"}

    def start(self, prefix: str) -> str:
        return ""

    def pages(self, rest: str, prefix: str, limit: int) -> Iterator[tuple[list[tuple[str, int]], list[str]]]:
        """Pages of (key, size) below the folder ``rest``, and folders left over after ``limit`` keys."""
        import pyarrow.fs as pafs

        fs, root = self._place
        folders, seen = [rest], 0
        while folders and seen < limit:
            inside = fs.get_file_info(pafs.FileSelector(f"{root}/{folders.pop()}", allow_not_found=True))
            for at in range(0, len(inside), PAGE):
                page = []
                for info in inside[at:at + PAGE]:
                    folder = info.type == pafs.FileType.Directory
                    key = info.path[len(root):].lstrip("/") + "/" * folder
                    if folder and (key.startswith(prefix) or prefix.startswith(key)):
                        folders.append(key)
                    page.append((key, 0 if folder else info.size))
                yield [entry for entry in page if entry[0].startswith(prefix)], []
            seen += len(inside)
        yield [], folders

    def holds(self, key: str) -> bool:
        """Whether a file can have this key as its path: no empty, '.', '..' or overlong names."""
        return all(name not in ("", ".", "..") and len(name.encode()) <= 255 for name in key.rstrip("/").split("/"))

    def read(self, key: str):
        fs, root = self._place
        return fs.open_input_stream(f"{root}/{key}")

    def make_folder(self, key: str) -> None:
        fs, root = self._place
        fs.create_dir(f"{root}/{key.rstrip('/')}", recursive=True)

    def write(self, key: str, source) -> int:
        """Write beside the tree's files first, then move into place, so no half-written file is ever seen."""
        fs, root = self._place
        self.make_folder(self._parts)
        self.make_folder(key.rpartition("/")[0])
        part, size = f"{root}/{self._parts}/{uuid.uuid4().hex}", 0
        with fs.open_output_stream(part) as out:
            while chunk := source.read(1 << 22):
                size += out.write(chunk)
        fs.move(part, f"{root}/{key}")
        return size

    def finish(self) -> None:
        """Remove the folder of unfinished files that tasks of this store may have left."""
        import pyarrow.fs as pafs

        fs, root = self._place
        if fs.get_file_info(f"{root}/{self._parts}").type == pafs.FileType.Directory:
            fs.delete_dir(f"{root}/{self._parts}")


def _s3_client():
    import boto3

    return boto3.client("s3")


class BucketStore:
    """A bucket, or the keys below a prefix of it. Folders exist only as keys ending in '/'.

    ``connect`` makes the client in each task: an object with the S3 client's
    ``list_objects_v2``, ``get_object`` and ``upload_fileobj``.
    """

    def __init__(self, uri: str, connect: Callable = _s3_client):
        self.root = self.uri = uri.rstrip("/")
        self._bucket, _, base = self.root.split("://", 1)[1].partition("/")
        self._base = f"{base}/" if base else ""
        self._connect = connect

    @cached_property
    def _client(self):
        return self._connect()

    def __getstate__(self):
        return {k: v for k, v in vars(self).items() if k != "_client"}

    def start(self, prefix: str) -> str:
        return json.dumps(["", None])

    def pages(self, rest: str, prefix: str, limit: int) -> Iterator[tuple[list[tuple[str, int]], list[str]]]:
        """Pages of (key, size) of the key range ``rest``, and smaller ranges left over after ``limit`` keys.

        A range is [after, last]: keys behind the first up to and including the second.
        """
        after, last = json.loads(rest)
        first, seen = None, 0
        while seen < limit:
            answer = self._client.list_objects_v2(Bucket=self._bucket, Prefix=self._base + prefix, MaxKeys=PAGE,
                                                  StartAfter=self._base + after if after else "")
            page = [(o["Key"][len(self._base):], o["Size"]) for o in answer.get("Contents", [])]
            inside = [entry for entry in page if last is None or entry[0] <= last]
            yield [entry for entry in inside if entry[0]], []
            if len(inside) < len(page) or not answer.get("IsTruncated"):
                return
            first, after, seen = first or page[0][0], page[-1][0], seen + len(page)
        yield [], [json.dumps(part) for part in split_range(first or after, after, last)]

    def holds(self, key: str) -> bool:
        return bool(key)

    def read(self, key: str):
        return self._client.get_object(Bucket=self._bucket, Key=self._base + key)["Body"]

    def make_folder(self, key: str) -> None:
        import io

        self._client.upload_fileobj(io.BytesIO(), self._bucket, f"{self._base}{key.rstrip('/')}/")

    def write(self, key: str, source) -> int:
        """Upload a key; a bucket shows it only once it is whole."""
        counted = _Counted(source)
        self._client.upload_fileobj(counted, self._bucket, self._base + key)
        return counted.size

    def finish(self) -> None:
        """Uploads leave nothing behind."""


class _Counted:
    """A readable stream that counts the bytes taken from it."""

    def __init__(self, source):
        self._source, self.size = source, 0

    def read(self, size: int = -1) -> bytes:
        chunk = self._source.read(size) if size >= 0 else self._source.read()
        self.size += len(chunk)
        return chunk


def split_range(first: str, after: str, last: str | None) -> list[tuple[str, str | None]]:
    """Cut the keys behind ``after`` (up to ``last``) into ranges that can be listed side by side.

    ``first`` and ``after`` are the ends of the stretch listed so far. Cuts fall
    where letters or digits would count on from ``after``: at every character
    for the place where the stretch varies and the two before it, at the next
    character for places further left.
    """
    varies = next((i for i, (a, b) in enumerate(zip(first, after)) if a != b), min(len(first), len(after)) - 1)
    cuts = set()
    for i in range(varies + 1):
        run = next((r for r in _RUNS if r[0] <= after[i] < r[1]), None)
        if run:
            final = ord(run[1]) if i >= varies - 2 else ord(after[i]) + 1
            cuts |= {after[:i] + chr(c) for c in range(ord(after[i]) + 1, final + 1)}
    ends = [after, *sorted(c for c in cuts if last is None or c < last), last]
    return list(zip(ends, ends[1:]))


def file_store(place):
    """The store of a URI or path; a store passes through.

    Buckets (``s3://``, ``s3a://``, ``s3n://``) are read by key if boto3 is
    installed, otherwise as folder trees.
    """
    if not isinstance(place, str):
        return place
    bucket = re.match(r"s3[an]?://", place) and importlib.util.find_spec("boto3")
    return BucketStore(place) if bucket else FolderStore(place)
