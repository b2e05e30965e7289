"""Builders for small hand-made inputs."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from feedlake.sources.tables import DEVTO_ARTICLE, HN_CONTENT, LANDING


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def landing(spark, rows):
    """rows: (batch_id, line_no, endpoint, source_item_id, payload, landed_at);
    a payload that is not a string is JSON-encoded."""
    out = []
    for b, line, ep, sid, payload, at in rows:
        text = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        out.append((b, line, ep, sid, text, ts(at)))
    return spark.createDataFrame(out, LANDING)


def items(spark, rows):
    """rows of dicts with hn_content columns; missing columns get defaults."""
    defaults = dict(
        source_item_id=None, content_type="story", parent_item_id=None, author_username="a", title="t", text=None,
        url="https://x.test/a", posted_at=None, score=0, comments_count=0, is_valid=True, validation_errors=[],
        batch_id="b", processed_at=ts("2026-01-01 00:00:00"),
    )
    data = []
    for r in rows:
        d = {**defaults, **r}
        if isinstance(d["posted_at"], str):
            d["posted_at"] = ts(d["posted_at"])
        data.append(tuple(d[f.name] for f in HN_CONTENT.fields))
    return spark.createDataFrame(data, HN_CONTENT)


def articles(spark, rows):
    defaults = dict(
        source_item_id=None, author_username="a", title="t", description=None, url="https://dev.test/a",
        published_at=None, comments_count=0, reactions_count=0, reading_time=1, tags=[], is_valid=True,
        validation_errors=[], batch_id="b", processed_at=ts("2026-01-01 00:00:00"),
    )
    data = []
    for r in rows:
        d = {**defaults, **r}
        if isinstance(d["published_at"], str):
            d["published_at"] = ts(d["published_at"])
        data.append(tuple(d[f.name] for f in DEVTO_ARTICLE.fields))
    return spark.createDataFrame(data, DEVTO_ARTICLE)
