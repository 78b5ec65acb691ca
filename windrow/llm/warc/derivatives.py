"""Build a metadata record and a plain-text conversion record from each response in a crawl.

Both reference their response in ``WARC-Refers-To`` and inherit its URI, date and digests. The
metadata record also references the conversion in ``WARC-Concurrent-To``. Its JSON body contains
every WARC and HTTP header of the source, in order, the digest verification results, and the page's
title and links. Ids and dates depend only on the source, so task retries write identical bytes.
"""

import io
import json
import uuid
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from windrow.llm.batches import map_rows
from windrow.llm.warc.pages import Page, decode, parse_html
from windrow.llm.warc.records import (
    MalformedRecordError,
    Headers,
    Record,
    Response,
    verify_digest,
    compute_digest,
    read_records,
)

DERIVATIVE_SCHEMA = """
    warc_type STRING, record_id STRING, refers_to STRING, target_uri STRING,
    source_payload_digest STRING, block_digest STRING, record BINARY, problem STRING
"""

# Maps each header of a derived record to the response header it is copied from.
_INHERITED_HEADERS = {
    "WARC-Refers-To": "WARC-Record-ID",
    "WARC-Target-URI": "WARC-Target-URI",
    "WARC-Date": "WARC-Date",
    "WARC-Source-Block-Digest": "WARC-Block-Digest",
    "WARC-Source-Payload-Digest": "WARC-Payload-Digest",
}
_FIELDS_AS_COLUMNS = (
    "WARC-Type",
    "WARC-Record-ID",
    "WARC-Refers-To",
    "WARC-Target-URI",
    "WARC-Source-Payload-Digest",
    "WARC-Block-Digest",
)
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def build_derivatives(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return a row per record derived from the binary ``record`` column, ``keep`` columns first.

    Every response produces a metadata record. HTML and plain-text responses, even empty ones, also
    produce a conversion record. If the content cannot be read, the metadata row reports the error
    in ``problem``. Other record types are skipped. Null or malformed input produces one row with
    only ``problem`` set. Records are not deduplicated, and no shuffle is required.
    """
    derived_schema = StructType.fromDDL(DERIVATIVE_SCHEMA)
    passthrough_cols = [name for name in keep if name not in derived_schema.names]

    def derive_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
        for *passthrough, raw in rows:
            for fields, record, problem in _derive_records(raw):
                yield *passthrough, *map(
                    fields.get, _FIELDS_AS_COLUMNS
                ), record, problem

    schema = StructType(
        [*(records.schema[name] for name in passthrough_cols), *derived_schema]
    )
    return map_rows(records.select(*passthrough_cols, "record"), derive_rows, schema)


def _derive_records(
    raw: bytes | None,
) -> Iterator[tuple[dict[str, str], bytes | None, str | None]]:
    """Yield the header fields, bytes and error message of each record derived from ``raw``."""
    try:
        _, source = next(read_records(io.BytesIO(raw or b"")), (None, None))
        if source is None:
            raise MalformedRecordError("no record")
        if not (
            source.headers.first("WARC-Record-ID") and source.headers.first("WARC-Date")
        ):
            raise MalformedRecordError("no WARC-Record-ID or no WARC-Date")
    except MalformedRecordError as error:
        yield {}, None, str(error)
        return
    if (source.headers.first("WARC-Type") or "").lower() != "response":
        return

    values = {
        name: source.headers.first(origin)
        for name, origin in _INHERITED_HEADERS.items()
    }
    inherited = {name: value for name, value in values.items() if value is not None}
    metadata, page, problem = _extract_metadata(source)
    if page is not None:
        fields, conversion = _build_derived_record("conversion", inherited, page.text)
        yield fields, conversion, None
        inherited["WARC-Concurrent-To"] = fields["WARC-Record-ID"]
    yield *_build_derived_record(
        "metadata", inherited, json.dumps(metadata, separators=(",", ":"))
    ), problem


def _extract_metadata(source: Record) -> tuple[dict, Page | None, str | None]:
    """Return a response's metadata, its parsed page (if any) and an error message (if any)."""
    metadata = {
        "warc_headers": source.headers,
        "block_digest_holds": verify_digest(
            source.headers.first("WARC-Block-Digest"), source.block
        ),
    }
    try:
        response = Response.parse(source.block)
        payload = response.payload()
        expected_digest = source.headers.first("WARC-Payload-Digest")
        metadata |= {
            "http_status": response.status,
            "http_headers": response.headers,
            "payload_bytes": len(payload),
            "payload_digest_holds": verify_digest(expected_digest, payload),
        }
        page = _extract_page(response)
    except MalformedRecordError as error:
        return metadata | {"problem": str(error)}, None, str(error)
    if page is not None:
        metadata |= {"title": page.title, "links": page.links}
    return metadata, page, None


def _extract_page(response: Response) -> Page | None:
    content_type = response.headers.first("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type in ("text/html", "application/xhtml+xml"):
        return parse_html(decode(response.content(), content_type))
    if media_type == "text/plain":
        return Page(decode(response.content(), content_type))
    return None


def _build_derived_record(
    warc_type: str, inherited: dict[str, str], content: str
) -> tuple[dict[str, str], bytes]:
    block = content.encode("utf-8", "replace")
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{inherited['WARC-Refers-To']}#{warc_type}"
    )
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        **inherited,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Type": _CONTENT_TYPES[warc_type],
        "Content-Length": str(len(block)),
    }
    return fields, Record(Headers(fields.items()), block).to_bytes()
