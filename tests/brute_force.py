"""A slow, obviously-correct Python model of the change-set rules, for tests only."""

from __future__ import annotations

import datetime
import decimal

KEYS = ["student_id", "term_code", "class_nbr", "src_sys_id"]
NON_KEYS = ["enrl_status", "grade", "units", "grade_points", "enrl_added", "last_upd", "data_origin", "remark"]
LAYOUT = KEYS + NON_KEYS


def decode(raw: bytes) -> str:
    out, i, shifted = [], 0, False
    while i < len(raw):
        if raw[i : i + 4] == b"\x1b$)A":
            i += 4
        elif raw[i] == 0x0E:
            shifted, i = True, i + 1
        elif raw[i] == 0x0F:
            shifted, i = False, i + 1
        elif shifted:
            out.append(bytes([raw[i] | 0x80, raw[i + 1] | 0x80]).decode("gb2312"))
            i += 2
        else:
            out.append(chr(raw[i]))
            i += 1
    return "".join(out)


def split(text: str, sep: str = "\t") -> list:
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf.append(text[j])
                    j += 1
            if j < n and (j + 1 == n or text[j + 1] == sep):
                fields.append("".join(buf))
                i = j + 1
            else:
                end = text.find(sep, i)
                end = n if end < 0 else end
                fields.append(text[i:end])
                i = end
        else:
            end = text.find(sep, i)
            end = n if end < 0 else end
            raw = text[i:end]
            fields.append(None if raw in ("", "\\N") else raw)
            i = end
        if i >= n:
            return fields
        i += 1
        if i == n:
            fields.append(None)
            return fields


def _ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.datetime.strptime(text, fmt)


CASTS = {
    "class_nbr": lambda v: None if v is None else int(v),
    "units": lambda v: None if v is None else decimal.Decimal(v).quantize(decimal.Decimal("0.01")),
    "grade_points": lambda v: None if v is None else float(v),
    "enrl_added": _ts,
    "last_upd": _ts,
}


def typed(fields: list, columns: list[str]) -> dict:
    row = {}
    for i, c in enumerate(columns):
        v = fields[i] if i < len(fields) else None
        row[c] = CASTS.get(c, lambda x: x)(v)
    return row


def change_sets(records) -> dict[str, tuple[list[dict], list[dict]]]:
    """``{landing_dir: (updates, deletes)}`` for ENROLLMENT from change_record rows."""
    sets: dict[str, tuple[list, list]] = {}
    for r in sorted(records, key=lambda r: (r["landing_dir"], r["file_name"], r["record_no"])):
        ups, dels = sets.setdefault(r["landing_dir"], ([], []))
        if r["file_name"] == "ENROLLMENT_Update.csv":
            ups.append(typed(split(decode(bytes(r["raw"]))), LAYOUT))
        elif r["file_name"] == "ENROLLMENT_Delete.csv":
            dels.append(typed(split(decode(bytes(r["raw"])))[:4], KEYS))
    return sets


def _key(row):
    k = tuple(row[c] for c in KEYS)
    return None if any(v is None for v in k) else k


def _rank(row):
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in NON_KEYS)


def apply(target: list[dict], updates: list[dict], deletes: list[dict], null_safe: bool = False) -> list[dict]:
    winners: dict = {}
    for u in updates:
        k = _key(u)
        if k is not None and (k not in winners or _rank(u) > _rank(winners[k])):
            winners[k] = u
    target_keys = {_key(t) for t in target if _key(t) is not None}
    out = []
    for t in target:
        w = winners.get(_key(t))
        if w is not None:
            if null_safe:
                changed = any(t[c] != w[c] for c in NON_KEYS)
            else:
                changed = any(t[c] is not None and w[c] is not None and t[c] != w[c] for c in NON_KEYS)
            if changed:
                t = {**t, **{c: w[c] for c in NON_KEYS}}
        out.append(t)
    out += [u for u in updates if _key(u) is None or _key(u) not in target_keys]
    gone = {_key(d) for d in deletes if _key(d) is not None}
    return [r for r in out if _key(r) is None or _key(r) not in gone]
