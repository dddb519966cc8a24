"""Builders for synthetic WARC and ARC test files, including corrupt ones."""

import base64
import gzip
import hashlib


def sha1_digest(body: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()


def http_response(
    body: bytes,
    content_type: str = "text/html",
    code: int = 200,
    chunk: int | None = None,
) -> bytes:
    header = f"HTTP/1.1 {code} Fine\r\ncontent-TYPE:  {content_type} \r\n".encode()
    if chunk is None:
        return header + b"\r\n" + body
    chunks = [body[start : start + chunk] for start in range(0, len(body), chunk)]
    chunked_body = b"".join(
        b"%x;note=1\r\n%s\r\n" % (len(data), data) for data in chunks
    )
    return header + b"Transfer-Encoding: Chunked\r\n\r\n" + chunked_body + b"0\r\n\r\n"


def warc_record(
    url: str,
    block: bytes,
    record_type: str = "response",
    date: str = "2024-01-02T03:04:05Z",
    **fields,
) -> bytes:
    header_fields = {
        "WARC-Type": record_type,
        "warc-target-uri": url,
        "WARC-Date": date,
        "Content-Length": len(block),
    }
    header_fields |= {name.replace("_", "-"): value for name, value in fields.items()}
    header = "".join(f"{name}: {value}\r\n" for name, value in header_fields.items())
    return f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def arc_record(
    url: str,
    block: bytes,
    content_type: str = "text/html",
    date: str = "20190102030405",
) -> bytes:
    return (
        f"{url} 192.0.2.1 {date} {content_type} {len(block)}\n".encode() + block + b"\n"
    )


def archive(*records: bytes) -> bytes:
    return b"".join(
        gzip.compress(record, compresslevel=1, mtime=0) for record in records
    )


def page_record(url: str, title: str, *links: str) -> bytes:
    anchors = "".join(f'<a href="{link}">link</a>' for link in links)
    return warc_record(
        url, http_response(f"<title>{title}</title><p>About {title}{anchors}".encode())
    )
