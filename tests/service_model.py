"""A one-request-at-a-time model of the article service, in plain Python.

Used as the brute-force reference for the set-based Spark replay: it
decodes each logged request independently of the library (``hmac``,
``base64``, ``json`` from the standard library) and applies the requests in
``seq`` order to dictionaries.
"""

from __future__ import annotations

import base64
import binascii
import calendar
import hashlib
import hmac
import json
import re
from collections import Counter, defaultdict

BEARER = re.compile(r"Bearer\s(\S+)", re.ASCII)
ID = re.compile(r"^[+-]?[0-9]+$")
B64URL = re.compile(r"^[A-Za-z0-9_-]*$")
STATUS = {"ok": 200, "created": 201, "updated": 200, "voted": 200, "deleted": 200, "bad_request": 400,
          "unauthorized": 401, "invalid_token": 401, "not_found": 404, "unsupported": 501, "ignored": None}


def _b64url(seg: str):
    if not B64URL.match(seg) or len(seg) % 4 == 1:
        return None
    try:
        return base64.urlsafe_b64decode(seg + "=" * (-len(seg) % 4))
    except (binascii.Error, ValueError):
        return None


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _json_object(text):
    try:
        doc = json.loads(text, object_pairs_hook=_no_dupes)
    except (ValueError, TypeError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def audit(header, ts, key: bytes) -> dict:
    """auth_state, username, role, exp, token and reason of one request."""
    out = {"auth_state": "invalid", "username": None, "role": None, "exp": None, "token": None, "reason": None}
    h = header.strip() if header is not None else None
    if not h:
        return {**out, "auth_state": "anonymous"}
    m = BEARER.search(h)
    if not m:
        return {**out, "reason": "no_bearer"}
    token = m.group(1)
    out["token"] = token
    parts = token.split(".")
    claims = None
    if len(parts) == 3:
        raw = _b64url(parts[1])
        if raw is not None:
            try:
                claims = _json_object(raw.decode("utf-8"))
            except UnicodeDecodeError:
                claims = None
    if claims is None:
        return {**out, "reason": "malformed"}
    mac = hmac.new(key, f"{parts[0]}.{parts[1]}".encode(), hashlib.sha256).digest()
    if base64.urlsafe_b64encode(mac).rstrip(b"=").decode() != parts[2]:
        return {**out, "reason": "bad_signature"}
    exp = claims.get("exp")
    if isinstance(exp, bool) or not isinstance(exp, (int, float)):
        return {**out, "reason": "no_exp"}
    if exp < calendar.timegm(ts.timetuple()):
        return {**out, "reason": "expired"}
    user, role = claims.get("utilisateur"), claims.get("role")
    return {**out, "auth_state": "valid", "username": user if isinstance(user, str) else None,
            "role": role if isinstance(role, str) else None, "exp": int(exp)}


def decode(row: dict, key: bytes) -> dict:
    params = row["params"] or {}
    if isinstance(params, list):
        params = dict(params)
    a = audit(row["auth_header"], row["ts"], key)
    raw_id = params.get("id")
    article_id = None
    if raw_id is not None:
        t = raw_id.strip()
        if ID.match(t) and -(2 ** 63) <= int(t) < 2 ** 63:
            article_id = int(t)
    content = None
    if row["body"] is not None:
        doc = _json_object(row["body"])
        if doc is not None and isinstance(doc.get("contenu"), str):
            content = doc["contenu"]
    return {"seq": row["seq"], "ts": row["ts"], "method": row["method"], "auth_state": a["auth_state"],
            "username": a["username"], "role": a["role"], "has_id": "id" in params, "article_id": article_id,
            "has_like": "like" in params, "has_dislike": "dislike" in params, "content": content}


class Service:
    """Article and reaction tables changed one request at a time."""

    def __init__(self, articles, reactions, high_water):
        self.articles = {a["article_id"]: dict(a) for a in articles}
        self.rows = defaultdict(list)        # (article_id, username) -> list of votes
        for r in reactions:
            self.rows[(r["article_id"], r["username"])].append(r["vote"])
        self.high_water = high_water
        self.outcomes, self.receipts, self.vote_log, self.edits = [], [], [], []
        self.born, self.died = {}, {}

    def counts(self, article_id):
        likes = dislikes = 0
        for (a, _), votes in self.rows.items():
            if a == article_id:
                likes += sum(1 for v in votes if v == 1)
                dislikes += sum(1 for v in votes if v == -1)
        return likes, dislikes

    def apply(self, r):
        outcome, target = self._judge(r), r["article_id"]
        if outcome == "created":
            target = self.high_water
        self.outcomes.append({"seq": r["seq"], "outcome": outcome, "status": STATUS[outcome], "article_id": target})
        if outcome in ("created", "updated", "voted"):
            a = self.articles[target]
            self.receipts.append((r["seq"], outcome, target, a["published_at"], a["content"], a["author"],
                                  *self.counts(target)))
        return outcome

    def _judge(self, r):
        m, state, role, user = r["method"], r["auth_state"], r["role"], r["username"]
        if state == "invalid":
            return "invalid_token"
        if state == "anonymous" and m != "GET":
            return "unauthorized"
        aid = r["article_id"]
        live = aid is not None and aid in self.articles
        owner = live and user is not None and self.articles[aid]["author"] == user
        if m == "GET":
            if state == "valid" and role not in ("moderator", "publisher"):
                return "ignored"
            if r["has_id"] and not live:
                return "not_found"
            if state == "valid" and role == "publisher" and not r["has_id"] and not self.articles:
                return "not_found"
            return "ok"
        if m == "POST":
            if role != "publisher" or r["content"] is None:
                return "ignored"
            self.high_water += 1
            ts = r["ts"].replace(microsecond=0)
            self.articles[self.high_water] = {"article_id": self.high_water, "published_at": ts,
                                              "content": r["content"], "author": user}
            self.born[self.high_water] = r["seq"]
            return "created"
        if m in ("PUT", "PATCH"):
            if role != "publisher" or not r["has_id"]:
                return "unauthorized"
            if not live:
                return "not_found"
            if m == "PUT":
                if not owner:
                    return "ignored"
                if r["content"] is None or r["content"] == "":
                    return "bad_request"
                old = self.articles[aid]["content"]
                self.edits.append((r["seq"], aid, user, len(old), len(r["content"]), old == r["content"]))
                self.articles[aid]["content"] = r["content"]
                return "updated"
            if r["has_like"] == r["has_dislike"]:
                return "bad_request"
            vote = 1 if r["has_like"] else -1
            votes = self.rows[(aid, user)]
            prior = len(votes)
            self.vote_log.append((r["seq"], aid, user, prior, votes[0] if prior == 1 else None, vote))
            if prior == 1:
                votes[0] = vote
            else:
                votes.append(vote)
            return "voted"
        if m == "DELETE":
            if role not in ("moderator", "publisher"):
                return "ignored"
            if not r["has_id"]:
                return "bad_request"
            if not live or (role == "publisher" and not owner):
                return "not_found"
            self.died[aid] = r["seq"]
            del self.articles[aid]
            return "deleted"
        return "unsupported"

    def reaction_rows(self) -> Counter:
        return Counter((a, u, v) for (a, u), votes in self.rows.items() for v in votes)


def replay(raw_rows, articles, reactions, high_water, key: bytes) -> Service:
    distinct = {}
    for row in raw_rows:
        distinct.setdefault(row["seq"], row)
    svc = Service(articles, reactions, high_water)
    for seq in sorted(distinct):
        svc.apply(decode(distinct[seq], key))
    return svc
