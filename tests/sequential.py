"""Plain sequential replays used as brute-force references in the tests.

Each applies requests one at a time, in (ts, seq) order, to Python rows.
They are deliberately naive: they state the rules, not an efficient plan.
"""

from __future__ import annotations

from decimal import Decimal

TRIM = " \t\n\r\x00\x0b"
ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")]


def clean(text):
    if text is None:
        return None
    text = text.strip(TRIM)
    for raw, entity in ENTITIES:
        text = text.replace(raw, entity)
    return text


def blank(text):
    return text is None or text.strip(TRIM) == ""


def replay_catalog(rows, requests, fields, text_fields, post_reason, post_values, blocked=frozenset()):
    """Final table of interleaved POST/PUT/DELETE requests; rows are dicts keyed by field name."""
    table = {r["id"]: {f: r[f] for f in fields} for r in rows}
    next_id = max(table, default=0)
    for req in sorted(requests, key=lambda r: (r["ts"], r["seq"])):
        method = req["method"]
        if method == "POST":
            if post_reason(req) is None:
                next_id += 1
                table[next_id] = post_values(req)
        elif method == "PUT":
            if req["id"] in table:
                given = {f: (clean(req[f]) if f in text_fields else req[f]) for f in fields if req[f] is not None}
                if given:
                    table[req["id"]].update(given)
        elif method == "DELETE":
            if req["id"] in table and req["id"] not in blocked:
                del table[req["id"]]
    return table
