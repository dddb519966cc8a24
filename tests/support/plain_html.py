"""Reference implementation of page parsing, built on the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser


def collapse_whitespace(text: str | None) -> str | None:
    return re.sub(r"[ \t\n\f\r]+", " ", text or "").strip(" ") or None


def decode(payload: bytes, content_type: str) -> str:
    charset_match = re.search(r"""(?i)charset=["']?([^\s;"']+)""", content_type)
    try:
        return payload.decode(charset_match[1] if charset_match else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def resolve(base_url: str | None, link: str) -> str:
    """Resolve a link against a base URL, following RFC 3986 section 5.2."""
    uri_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
    )
    scheme, authority, path, query, fragment = uri_pattern.fullmatch(link).groups("")
    base_scheme, base_authority, base_path, base_query, _ = uri_pattern.fullmatch(
        base_url or ""
    ).groups("")
    if scheme or not base_scheme or not base_authority[2:]:
        return link
    if not authority and not path:
        return (
            base_scheme + base_authority + base_path + (query or base_query) + fragment
        )
    if not authority and not path.startswith("/"):
        path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    resolved, segments = [], path.split("/")[1:]
    for segment in segments:
        resolved = (
            resolved[:-1]
            if segment == ".."
            else resolved if segment == "." else [*resolved, segment]
        )
    if segments[-1:] in (["."], [".."]):
        resolved.append("")
    return (
        base_scheme
        + (authority or base_authority)
        + "".join(f"/{segment}" for segment in resolved)
        + query
        + fragment
    )


class ReferencePageParser(HTMLParser):
    def __init__(self, html: str, url: str | None):
        super().__init__()
        self._open = Counter()
        self._meta = {}
        self._titles = []
        self._bases = []
        self._links = []
        self._all, self._main, self._outside = [], [], []
        self._in_link = self._has_main = False
        self.feed(html)
        self.close()
        base_url = next(iter(self._bases), None) or url
        self.title = collapse_whitespace("".join(next(iter(self._titles), [])))
        self.keywords, self.description = (
            collapse_whitespace(self._meta.get(name))
            for name in ("keywords", "description")
        )
        self.content = collapse_whitespace("".join(self._all))
        self.boiled = collapse_whitespace(
            "".join(self._main if self._has_main else self._outside)
        )
        self.outlinks = [
            {"url": resolve(base_url, href), "text": collapse_whitespace("".join(text))}
            for href, text in self._links
        ]

    def handle_starttag(self, tag, attrs):
        attrs_by_name = {name: value or "" for name, value in reversed(attrs)}
        self._emit(" ")
        self._open[tag] += 1
        self._has_main |= tag in ("article", "main")
        if tag == "title":
            self._titles.append([])
        elif tag == "meta":
            self._meta.setdefault(
                attrs_by_name.get("name", "").lower(), attrs_by_name.get("content")
            )
        elif tag == "base" and "href" in attrs_by_name:
            self._bases.append(attrs_by_name["href"].strip())
        elif tag == "a" and "href" in attrs_by_name:
            self._links.append((attrs_by_name["href"].strip(" \t\n\f\r"), []))
            self._in_link = True

    def handle_endtag(self, tag):
        self._emit(" ")
        self._open[tag] = max(self._open[tag] - 1, 0)
        self._in_link &= tag != "a"

    def handle_data(self, data):
        if self._open["title"]:
            self._titles[-1].append(data)
        elif not self._open["script"] and not self._open["style"]:
            self._emit(data)

    def _emit(self, text):
        self._all.append(text)
        if self._open["article"] or self._open["main"]:
            self._main.append(text)
        if not any(self._open[name] for name in ("nav", "header", "footer", "aside")):
            self._outside.append(text)
        if self._in_link:
            self._links[-1][1].append(text)
