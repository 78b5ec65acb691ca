"""Row-by-row Python reference implementations used to verify the Spark jobs."""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from typing import NamedTuple
from urllib.parse import unquote

from tests.building import TARGET_PATH, utc_datetime


class Hit(NamedTuple):
    shard: int
    path: str
    key: int
    time: int
    batch_min: int | None


def decode(text: str) -> str | None:
    return None if re.search("%(?![0-9a-fA-F]{2})", text) else unquote(text)


def split_uri(uri: str) -> tuple[str | None, list[tuple[str, str | None]]]:
    """Return the decoded path and the decoded query parameters in order."""
    path, _, query = uri.partition("#")[0].partition("?")
    raw_params = (
        param.lstrip("=").replace("+", " ") for param in re.split("[&;]", query)
    )
    pairs = (map(decode, param.partition("=")[::2]) for param in raw_params if param)
    return decode(path), [(name, value) for name, value in pairs if name is not None]


def parse_bounded_int(text: str | None, min_value: int, max_value: int) -> int | None:
    is_integer = text is not None and re.fullmatch("[+-]?[0-9]+", text)
    return int(text) if is_integer and min_value <= int(text) <= max_value else None


def _parse_request_time(fields: dict) -> int | None:
    return parse_bounded_int(fields.get("request_time"), 1 - 10**10, 10**10 - 1)


def extract_hits(batches: Iterable[dict]) -> Iterator[Hit]:
    """Yield valid requests to the target path in arrival order."""
    for batch in sorted(batches, key=lambda batch: batch["batch_id"]):
        log_lists = (
            group["logs"]
            for group in batch["log_groups"] or []
            if group and group["logs"]
        )
        groups = [
            [(log or {}).get("contents") or {} for log in logs] for logs in log_lists
        ]
        first_times = (_parse_request_time(group[0]) for group in groups)
        batch_min = min(
            (time for time in first_times if time is not None), default=None
        )
        ingest_seconds = int((batch["ingest_time"] - utc_datetime(0)).total_seconds())
        for fields in (fields for group in groups for fields in group):
            path, parameters = split_uri(fields.get("uri") or "")
            key = parse_bounded_int(
                dict(reversed(parameters)).get("id"), -(2**31), 2**31 - 1
            )
            time = (
                0 if fields.get("request_time") is None else _parse_request_time(fields)
            )
            if (
                (path or "").lower() == TARGET_PATH
                and key is not None
                and time is not None
            ):
                yield Hit(
                    batch["shard"],
                    path,
                    key,
                    time if time > 0 else ingest_seconds,
                    batch_min,
                )


def expected_documents(batches: Iterable[dict], seconds: int = 60) -> list[tuple]:
    """Return the index job's expected ``(window_start, path, key, count, timestamp)``, sorted."""
    watermark, window_counts = 0, {}
    for hit in extract_hits(batches):
        _count_hit(window_counts, hit, watermark, seconds)
        if hit.batch_min is not None and hit.time >= hit.batch_min:
            watermark = max(watermark, hit.batch_min)
    return _get_closed_windows(window_counts, watermark, seconds)


def expected_slowest_shard_documents(
    batches: Iterable[dict], idle_seconds: int
) -> list[tuple]:
    """Like :func:`expected_documents`, but use the minimum watermark across non-idle shards."""
    watermark, window_counts, last_seen, shard_watermarks, ingest_clock = (
        0,
        {},
        {},
        {},
        datetime.min,
    )

    def get_min_active_watermark() -> int:
        idle_timeout = timedelta(seconds=idle_seconds)
        active_shards = (
            shard
            for shard, time in last_seen.items()
            if ingest_clock - time <= idle_timeout
        )
        return min(shard_watermarks.get(shard, 0) for shard in active_shards)

    for batch in sorted(batches, key=lambda batch: batch["batch_id"]):
        ingest_clock = last_seen[batch["shard"]] = max(
            ingest_clock, batch["ingest_time"]
        )
        watermark = max(watermark, get_min_active_watermark())
        for hit in extract_hits([batch]):
            _count_hit(window_counts, hit, watermark, 60)
            if hit.batch_min is not None and hit.time >= hit.batch_min:
                shard_watermarks[hit.shard] = max(
                    shard_watermarks.get(hit.shard, 0), hit.batch_min
                )
            watermark = max(watermark, get_min_active_watermark())
    return _get_closed_windows(window_counts, watermark, 60)


def _count_hit(window_counts: dict, hit: Hit, watermark: int, seconds: int) -> None:
    window_start = hit.time - hit.time % seconds
    if window_start + seconds > watermark:
        timestamp_ms = 2**63 - 1 if hit.batch_min is None else hit.batch_min * 1000
        window_counts.setdefault((window_start, hit.path, hit.key), [0, timestamp_ms])[
            0
        ] += 1


def _get_closed_windows(
    window_counts: dict, watermark: int, seconds: int
) -> list[tuple]:
    return sorted(
        (utc_datetime(window_start), path, key, *aggregates)
        for (window_start, path, key), aggregates in window_counts.items()
        if window_start + seconds <= watermark
    )
