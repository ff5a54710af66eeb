"""Builders for small made-up event documents used by the tests."""

from __future__ import annotations

import datetime as dt
import json


def push(event_id="1", created="2024-03-10T10:00:00Z", user=(7, "ana"), repo=(100, "acme/api"), ref="refs/heads/main",
         commits=None, size=None, extra=None, **payload_extra):
    if commits is None:
        commits = [commit("a1")]
    payload = {"push_id": 900 + int(event_id) if str(event_id).isdigit() else 1, "repository_id": repo[0],
               "size": len(commits) if isinstance(commits, list) and size is None else size,
               "distinct_size": 1, "ref": ref, "head": "h", "before": "b", "commits": commits}
    payload.update(payload_extra)
    doc = {"id": event_id, "type": "PushEvent",
           "actor": {"id": user[0], "login": user[1], "display_login": user[1], "avatar_url": "u"},
           "repo": {"id": repo[0], "name": repo[1]}, "payload": payload, "public": True, "created_at": created}
    if event_id is ...:
        del doc["id"]
    if extra:
        doc.update(extra)
    return json.dumps(doc, separators=(",", ":"), ensure_ascii=False)


def commit(sha, message="msg", email="a@example.com", name="a", distinct=True):
    return {"sha": sha, "author": {"email": email, "name": name}, "message": message, "distinct": distinct,
            "url": f"https://example.com/{sha}"}


def fork(event_id="2", created="2024-03-10T11:00:00Z", user=(8, "bo"), repo=(100, "acme/api"), forkee=(500, "bo/api")):
    doc = {"id": event_id, "type": "ForkEvent",
           "actor": {"id": user[0], "login": user[1], "display_login": user[1]},
           "repo": {"id": repo[0], "name": repo[1]},
           "payload": {"forkee": {"id": forkee[0], "full_name": forkee[1], "fork": True}},
           "public": True, "created_at": created}
    return json.dumps(doc, separators=(",", ":"))


T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def bronze(spark, docs, times=None):
    times = times or [T0] * len(docs)
    return spark.createDataFrame(list(zip(docs, times)), "event_data string, event_time timestamp_ntz")
