"""WARC 1.1 records of web pages as bytes, each compressed on its own so that it can be read alone."""

from __future__ import annotations

import base64
import gzip
import hashlib
from typing import NamedTuple
from urllib.parse import quote

from ledgerloom.operators.shipping import ship_by_value

PAGE_ID = "<urn:page:{}>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class PageRecord(NamedTuple):
    """A page as its record tells it; ``payload`` is null in revisits, size and digest never are."""

    page_id: str | None
    url: str
    record_type: str
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def write_record(page_id: str | None, url: str | None, payload: bytes, date: str, refers_to: str | None, revisit: bool) -> bytes:
    """The record of a page; a revisit names the page that holds the same payload instead of holding it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": PAGE_ID.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": PAGE_ID.format("" if refers_to is None else refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_id(name: str | None) -> str | None:
    return name and name[len("<urn:page:") : -1] or None


def read_record(data: bytes) -> PageRecord:
    """A page from the bytes of its record; raises an error where the payload doesn't match its digest."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(_fields(http)["Content-Length"])
    if not revisit and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return PageRecord(
        _page_id(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
        _page_id(fields.get("WARC-Refers-To")), size, digest, None if revisit else payload,
    )


ship_by_value(__name__)
