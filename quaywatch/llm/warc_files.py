"""File formats and I/O for web archives: WARC 1.1 records and block-compressed index shards.

Each record and each block is a separate gzip member. A file is therefore a standard gzip stream
that also supports random access to any member by offset and length.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Mapping
from contextlib import AbstractContextManager
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 3
_MAX_OPEN_FILES = 64

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_URL_PARTS = re.compile(
    r"(?:[^:/?#]*://)?(?:[^/?#]*@)?(\[[^/?#\]]*\]|[^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
)


class Location(NamedTuple):
    """The byte range of a gzip member; ``file`` is relative to the archive's folder."""

    file: str
    offset: int
    length: int


def target_uri(url: str | None) -> str:
    """Percent-encode the URL as printable ASCII so that it cannot break a header or an index line."""
    return quote(url, _URI_PUNCTUATION) if url else "about:blank"


def url_key(url: str | None) -> str:
    """Return a SURT-style key that sorts a domain's pages together, e.g. ``org,example,www)/a?b=1``.

    The key is lower-case, has sorted query parameters, and omits the scheme, user info, default port and fragment.
    """
    host, port, path, query = _URL_PARTS.match(target_uri(url).lower()).groups()
    reversed_host = ",".join(reversed(host.strip(".").split(".")))
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{reversed_host}{'' if port in (':80', ':443') else port}){path or '/'}{sorted_query}"


def format_record(
    page_id: int,
    url: str | None,
    payload: bytes,
    date: str,
    original: Mapping[str, object] | None = None,
) -> bytes:
    """Serialise a response record, or a revisit without the payload if ``original`` (``page_id``, ``url``) is given."""
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (b"" if original else payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest, date),
            "WARC-Refers-To-Target-URI": target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{header_lines}\r\n".encode() + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP payload. Raise if it is truncated or not a WARC record."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    version, *header_lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in header_lines)
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("not a whole WARC record")
    return headers, body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]


class MemberWriter(AbstractContextManager):
    """Appends gzip members, rolling over to a new file once the size limit is reached.

    File names are unique, so a retried task never overwrites the output of another attempt.
    """

    def __init__(self, folder: str, path_template: str, max_file_bytes: int):
        self._system, self._root = FileSystem.from_uri(folder)
        self._pattern = path_template
        self._max_file_bytes = max_file_bytes
        self._stream: pa.NativeFile | None = None
        self._name, self._offset = "", 0

    def append(self, content: bytes) -> Location:
        """Compress and write one member."""
        if self._stream is None or self._offset >= self._max_file_bytes:
            self.__exit__()
            self._name, self._offset = self._pattern.format(uuid.uuid4().hex), 0
            path = f"{self._root}/{self._name}"
            self._system.create_dir(path.rpartition("/")[0])
            self._stream = self._system.open_output_stream(
                path, compression=None, buffer_size=1024**2
            )
        member = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._offset += self._stream.write(member)
        return Location(self._name, self._offset - len(member), len(member))

    def __exit__(self, *exc_info: object) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader(AbstractContextManager):
    """Reads individual gzip members by byte range, with a bounded cache of open file handles."""

    def __init__(self, folder: str):
        self._system, self._root = FileSystem.from_uri(folder)
        self._open: dict[str, pa.NativeFile] = {}

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress one member, verifying its gzip checksum."""
        if file not in self._open:
            if len(self._open) == _MAX_OPEN_FILES:
                self._open.pop(next(iter(self._open))).close()
            self._open[file] = self._system.open_input_file(f"{self._root}/{file}")
        return zlib.decompress(self._open[file].read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *exc_info: object) -> None:
        for stream in self._open.values():
            stream.close()


def parse_block(block: bytes) -> tuple[list[str], list[str]]:
    """Parse a block of ``key {json}`` index lines into parallel lists of keys and JSON strings."""
    lines = [line.split(" ", 1) for line in block.decode().splitlines()]
    return [key for key, _ in lines], [entry for _, entry in lines]


def _record_id(page_id: object, digest: str, date: str) -> str:
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_OID, json.dumps([page_id, digest, date])).urn}>"
    )
