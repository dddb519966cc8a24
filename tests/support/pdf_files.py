"""Builders for synthetic PDF test files, complete except for the cross-reference (xref) table entries."""

WIN_ANSI_FONT = (
    b"<</Type/Font/Subtype/Type1/BaseFont/Courier/Encoding/WinAnsiEncoding>>"
)


def stream(data: bytes, dict_entries: bytes = b"") -> bytes:
    return b"<<%s/Length %d>>\nstream\n%s\nendstream" % (dict_entries, len(data), data)


def revision(objects: dict[int, bytes], trailer: bytes = b"") -> bytes:
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return (
        body
        + b"xref\n0 0\ntrailer\n<</Root 1 0 R%s>>\nstartxref\n0\n%%%%EOF\n" % trailer
    )


def pdf(
    *streams: bytes,
    font: bytes = WIN_ANSI_FONT,
    more: dict[int, bytes] | None = None,
    trailer: bytes = b""
) -> bytes:
    """Build a PDF with one page per content stream.

    Stream objects are numbered from 10 and written in reverse order. Pages inherit the font from the page tree.
    """
    stream_ids = range(10, 10 + len(streams))
    objects = {
        1: b"<</Type/Catalog/Pages 2 0 R>>",
        2: b"<</Type/Pages/Kids[3 0 R]/Resources<</Font<</F1 %s>>>>>>" % font,
        3: b"<</Type/Pages/Kids[%s]>>"
        % b" ".join(b"%d 0 R" % (stream_id + 1000) for stream_id in stream_ids),
        **{
            stream_id + 1000: b"<</Type/Page/Contents %d 0 R>>" % stream_id
            for stream_id in stream_ids
        },
        **dict(reversed(list(zip(stream_ids, streams)))),
    }
    return b"%PDF-1.4\n" + revision(objects | (more or {}), trailer)
