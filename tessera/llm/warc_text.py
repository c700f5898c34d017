"""Derive metadata and plain text records from the response records of a web archive.

Both derivatives name the response they come from (``WARC-Refers-To``) and keep
its URI, date and payload digest. The metadata record also keeps the source's
HTTP headers, the page title and its links.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"(?i)<!--|<(head|script|style|template|noscript)\b[^>]*>")
_END = {name: re.compile(rf"(?i)</{name}\s*>") for name in ("head", "script", "style", "template", "noscript", "title")}
#: A head without an end tag ends before the first thing that can't stand in it.
_OPEN_HEAD = re.compile(r"(?is)<head\b[^>]*>(?:\s+|</?(?:meta|link|base)\b[^>]*>|<title\b[^>]*>.*?</title\s*>)*")
_BREAK = re.compile(r"(?i)</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|pre|blockquote|title|hr)\b[^>]*>")
_TAG = re.compile(r"(?s)<[a-zA-Z/!?][^>]*>")
_TITLE = re.compile(r"(?is)<title\b[^>]*>(.*?)</title\s*>")
_ANCHOR = re.compile(r"(?i)<a\b[^>]*>")
_LINK = re.compile(r"""(?is)<a\b[^>]*?\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_CHARSET = re.compile(r"(?i)charset\s*=\s*\"?([\w.:-]+)")
_RECORDS = ("type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
            "source_digest string, block_digest string, content_length bigint, block string, header string")


def split_response(block: bytes) -> tuple[str, str]:
    """(HTTP head, decoded body) of a response; an unknown character set is read as UTF-8."""
    head, _, body = block.partition(b"\r\n\r\n")
    head = head.decode("latin-1")
    named = _CHARSET.search(head)
    try:
        return head, body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return head, body.decode("utf-8", "replace")


def _tagged(page: str) -> int:
    """Where the last tag ends. Up to there every tag is closed, so a search for one never runs on in vain."""
    return page.rfind(">") + 1


def _titled(page: str) -> int:
    """Where the last title ends, 0 without one."""
    return max((m.end() for m in _END["title"].finditer(page)), default=0)


def _shown(page: str) -> str:
    """The page without comments, scripts, styles and closed heads."""
    out, at, end, heads = [], 0, _tagged(page), True
    while m := _HIDDEN.search(page, at, end):
        kind = m[1].lower() if m[1] else None
        if kind is None:
            stop = page.find("-->", m.end()) + 3
            stop = stop if stop > 2 else len(page)
        elif kind == "head":
            close = _END[kind].search(page, m.end()) if heads else None
            if not close:  # nor will any later one be closed
                heads = False
                out += [page[at:m.end()], " "]
                at = m.end()
                continue
            stop = close.end()
        else:
            close = _END[kind].search(page, m.end())
            stop = close.end() if close else len(page)
        out += [page[at:m.start()], " "]
        at = stop
    rest = page[at:]
    return "".join([*out, rest[:rest.find("<!--")] if "<!--" in rest[max(0, end - at):] else rest])


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line for each block of text."""
    page = _shown(page)
    cut = _titled(page)
    page = re.sub(r"\s+", " ", _OPEN_HEAD.sub(" ", page[:cut]) + page[cut:])
    cut = _tagged(page)
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", page[:cut])) + page[cut:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def links(page: str) -> list[str]:
    """Targets of all links, in order."""
    found = (_LINK.match(page, m.start()) for m in _ANCHOR.finditer(page, 0, _tagged(page)))
    return [html.unescape(next(g for g in m.groups() if g is not None)) for m in found if m]


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def _record(kind: str, content_type: str, block: str, source: dict) -> dict:
    """A record as columns; ``header`` is the text that stands before its block in a WARC file."""
    data = block.encode()
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source['record_id']}')}>"
    row = {"type": kind, "record_id": own, "refers_to": source["record_id"], "target_uri": source["target_uri"], "date": source["date"],
           "content_type": content_type, "source_digest": source["payload_digest"], "block_digest": digest(data),
           "content_length": len(data), "block": block}
    fields = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Refers-To": row["refers_to"], "WARC-Target-URI": row["target_uri"],
              "WARC-Date": row["date"], "WARC-Source-Payload-Digest": row["source_digest"], "WARC-Block-Digest": row["block_digest"],
              "Content-Type": content_type, "Content-Length": str(len(data))}
    head = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in fields.items() if v is not None)
    return row | {"header": f"WARC/1.1\r\n{head}\r\n"}


def derive(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    head, page = split_response(source["block"] or b"")
    title = _TITLE.search(page, 0, _titled(page))
    lines = [("http-header", x) for x in head.split("\r\n") if x]
    lines += [("title", html.unescape(title[1]))] if title else []
    lines += [("outlink", x) for x in dict.fromkeys(links(page))]
    metadata = "".join(f"{k}: {_one_line(v)}\r\n" for k, v in lines)
    return [_record("metadata", "application/warc-fields", metadata, source), _record("conversion", "text/plain", plain_text(page), source)]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``.

    Needs the columns ``record_id``, ``target_uri``, ``date``, ``payload_digest``
    (strings) and ``block`` (binary: the HTTP response); others are ignored. A
    null or empty block gives records without content; fields that are null are
    left out of the record's header. Record ids follow from the response's id,
    so a rerun names the same records, and repeated rows give repeated records.
    """
    fields = [c.split()[0] for c in _RECORDS.split(", ")]

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [r for source in batch.slice(at, 256).to_pylist() for r in derive(source)]
                kinds = [pa.int64() if f == "content_length" else pa.string() for f in fields]
                yield pa.RecordBatch.from_arrays([pa.array([r[f] for r in rows], k) for f, k in zip(fields, kinds)], fields)

    return responses.select("record_id", "target_uri", "date", "payload_digest", "block").mapInArrow(run, _RECORDS)


def write_records(records: DataFrame, path: str) -> None:
    """Write the records as WARC files, one for each partition, not compressed.

    Spark would compress a whole file at once, and readers of compressed archives need each record by itself.
    """
    record = F.concat("header", "block", F.lit("\r\n"))  # the writer adds the second line end that closes a record
    records.select(record).write.text(path, lineSep="\r\n")
