"""Plain-Python statements of the detail-metrics rebuild and the ingest merges, row by
row on small tables, to check the Spark plans against."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from stridelake.schemas import METRIC_COLUMNS

EPOCH = dt.datetime(1970, 1, 1)


def integer_id(payload: str):
    try:
        value = json.loads(payload).get("activityId")
    except (ValueError, AttributeError):
        return None
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def metrics_rows(items: list[tuple]) -> dict:
    """(activity_id, timestamp) -> row tuple, the last sample in (file, item, sample) order."""
    known = dict(METRIC_COLUMNS)
    out = {}
    for file_path, item_pos, payload in sorted(items, key=lambda r: (r[0], r[1])):
        aid = integer_id(payload)
        if aid is None:
            continue
        p = json.loads(payload)
        index = {}
        for d in p.get("metricDescriptors") or []:
            if isinstance(d, dict) and d.get("key") in known:
                i = d.get("metricsIndex")
                index[d["key"]] = i if isinstance(i, int) and not isinstance(i, bool) else None
        for sample in p.get("activityDetailMetrics") or []:
            metrics = (sample or {}).get("metrics") or []
            values = []
            for key, _ in METRIC_COLUMNS:
                i = index.get(key)
                values.append(metrics[i] if i is not None and 0 <= i < len(metrics) else None)
            ts = values[0]
            values[0] = None if ts is None else EPOCH + dt.timedelta(milliseconds=math.trunc(ts))
            out[(aid, values[0])] = tuple([aid] + values)
    return out


def listing_day(payload: str):
    p = json.loads(payload)
    s = p.get("startTimeLocal")
    if not isinstance(s, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s[:10]):
        return None
    try:
        return dt.date.fromisoformat(s[:10])
    except ValueError:
        return None


def valid_listings(listings: list[tuple]) -> list[tuple]:
    """(run_id, run_pos, data_root, payload, activity_id, day) in (run_id, run_pos) order."""
    out = []
    for run_id, run_pos, data_root, payload in sorted(listings, key=lambda r: (r[0], r[1])):
        aid, day = integer_id(payload), listing_day(payload)
        if aid is not None and day is not None:
            out.append((run_id, run_pos, data_root, payload, aid, day))
    return out


def day_file(root: str, category: str, day: dt.date) -> str:
    return f"{root}/bronze/{category}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}.json"


def merge(stored: list[tuple], upserts: dict[str, list[tuple]]) -> dict[str, list[str]]:
    """file -> payloads after merging ``upserts`` (file -> [(activity_id, payload)] in order)."""
    files: dict[str, list[tuple]] = {}
    for file_path, item_pos, payload in stored:
        files.setdefault(file_path, []).append((item_pos, payload))
    result = {f: [p for _, p in sorted(items)] for f, items in files.items()}
    for f, rows in upserts.items():
        entries: dict[int, str] = {}
        for _, payload in sorted(files.get(f, [])):
            aid = integer_id(payload)
            if aid is not None:
                entries[aid] = payload
        for aid, payload in rows:
            entries[aid] = payload
        result[f] = list(entries.values())
    return result


def ingest_summaries(listings: list[tuple], stored: list[tuple]) -> dict[str, list[str]]:
    upserts: dict[str, list[tuple]] = {}
    for _, _, root, payload, aid, day in valid_listings(listings):
        upserts.setdefault(day_file(root, "activities", day), []).append((aid, payload))
    return merge(stored, upserts)


def ingest_details(listings: list[tuple], fetches: list[tuple], stored: list[tuple]) -> dict[str, list[str]]:
    best = {}
    for run_id, aid, fetched_at, payload in fetches:
        if integer_id(payload) is None:
            continue
        key = (fetched_at, run_id, payload)
        if aid not in best or key > best[aid][0]:
            best[aid] = (key, payload)
    upserts: dict[str, list[tuple]] = {}
    seen = set()
    for _, _, root, _, aid, day in valid_listings(listings):
        if (root, day, aid) in seen or aid not in best:
            continue
        seen.add((root, day, aid))
        upserts.setdefault(day_file(root, "activity_details", day), []).append((aid, best[aid][1]))
    return merge(stored, upserts)
