"""Plain-Python statements of the ingest and window rules, used as brute-force references.

They process small inputs one record at a time, the way a single consumer would.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta, timezone

ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?$")
DECIMAL_TEXT = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)$")


def decode(value: bytes | None):
    """('ProcessingError'|'JSONDecodeError'|'NotObject'|None, parsed object or None)."""
    if value is None:
        return "ProcessingError", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "ProcessingError", None
    try:
        obj = json.loads(text)
    except json.JSONDecodeError:
        return "JSONDecodeError", None
    if not isinstance(obj, dict):
        return "NotObject", None
    return None, obj


def event_time(raw):
    """(utc datetime or None, offset minutes or None)."""
    if isinstance(raw, bool) or raw is None:
        return None, None
    if isinstance(raw, (int, float)):
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=raw), 0
    if not isinstance(raw, str):
        return None, None
    if raw.isdigit() and raw.isascii():
        return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=int(raw)), 0
    m = ISO.match(raw)
    if not m:
        return None, None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(8) or "")[:6].ljust(6, "0")
    zone = m.group(9)
    offset = 0
    if zone and zone != "Z":
        sign = -1 if zone[0] == "-" else 1
        offset = sign * (int(zone[1:3]) * 60 + int(zone[4:6]))
    try:
        wall = datetime(y, mo, d, h, mi, s, int(frac), tzinfo=timezone.utc)
    except ValueError:
        return None, None
    return wall - timedelta(minutes=offset), offset


def fields(obj: dict) -> dict:
    def text(key):
        v = obj.get(key)
        return v if isinstance(v, str) else None

    amount = obj.get("amount")
    if isinstance(amount, bool):
        amount = None
    elif isinstance(amount, (int, float)):
        amount = float(amount)
    elif isinstance(amount, str) and DECIMAL_TEXT.match(amount):
        amount = float(amount)
    else:
        amount = None
    instant, offset = event_time(obj.get("timestamp"))
    return {"transaction_id": text("transaction_id"), "card_id": text("card_id"), "amount": amount,
            "event_time": instant, "offset_minutes": offset, "location": text("location"),
            "merchant_category": text("merchant_category")}


def standard_failures(f: dict) -> list[str]:
    bad = []
    if f["transaction_id"] is None:
        bad.append("transaction_id")
    if f["card_id"] is None or not 1 <= len(f["card_id"]) <= 50:
        bad.append("card_id")
    a = f["amount"]
    if a is None or a != a or not a > 0:
        bad.append("amount")
    if f["event_time"] is None:
        bad.append("timestamp")
    if not f["location"]:
        bad.append("location")
    if not f["merchant_category"]:
        bad.append("merchant_category")
    return bad


def strict_failures(f: dict) -> list[str]:
    bad = []
    tid = f["transaction_id"]
    if tid is None:
        bad.append("transaction_id")
    else:
        h = tid.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
        if not re.fullmatch(r"[0-9a-fA-F]{32}", h):
            bad.append("transaction_id")
    c = f["card_id"]
    if c is None or (c.strip() == "" and not any(ch in "\x1c\x1d\x1e\x1f" for ch in c.strip())):
        bad.append("card_id")
    a = f["amount"]
    if a is None or a != a or a < 0 or a > 1_000_000:
        bad.append("amount")
    if f["event_time"] is None:
        bad.append("timestamp")
    if f["location"] is None:
        bad.append("location")
    if f["merchant_category"] is None:
        bad.append("merchant_category")
    return bad


def route(value) -> str | None:
    err, obj = decode(value)
    if err == "NotObject":
        return "ValidationError"
    if err:
        return err
    return "ValidationError" if strict_failures(fields(obj)) else None


def arrival_window(rows, window_seconds=60):
    """rows: (key, card, event_time_us, amount) in arrival order -> {key: (count, total)}."""
    state: dict[str, list] = {}
    out = {}
    w = window_seconds * 1_000_000
    for key, card, t, amount in rows:
        kept = [(x, y) for x, y in state.get(card, []) if x >= t - w]
        kept.append((t, amount))
        state[card] = kept
        out[key] = (len(kept), sum(y for _, y in kept))
    return out


MERCHANT_CODES = {"grocery": 0, "gas_station": 1, "restaurant": 2, "online": 3, "retail": 4, "travel": 5,
                  "entertainment": 6, "healthcare": 7, "education": 8, "utilities": 9}


def tiered_points(count, hour, weekend, deviation, risk, amount_norm):
    p = 5
    p += 65 if count >= 10 else 50 if count >= 8 else 35 if count >= 6 else 20 if count >= 4 else 0
    p += 15 if 2 <= hour <= 5 else 0
    p += 25 if deviation > 3 else 15 if deviation > 2 else 8 if deviation > 1 else 0
    p += 30 if risk > 0.7 else 15 if risk > 0.5 else 0
    p += 20 if amount_norm > 0.8 else 10 if amount_norm > 0.5 else 5 if amount_norm > 0.3 else 0
    p += 8 if weekend and 0 <= hour <= 4 else 0
    return min(p, 98)


def detect_v2(records, threshold=5):
    """records: (topic, partition, offset, broker_time, value) -> {position: alert tuple}."""
    accepted = []
    for topic, partition, offset, broker, value in records:
        err, obj = decode(value)
        if err:
            continue
        f = fields(obj)
        if standard_failures(f):
            continue
        accepted.append(((broker, partition, offset), (topic, partition, offset), f))
    accepted.sort(key=lambda r: r[0])
    state: dict[str, list] = {}
    alerts = {}
    for _, pos, f in accepted:
        t = f["event_time"]
        kept = [(x, y) for x, y in state.get(f["card_id"], []) if x >= t - timedelta(seconds=60)]
        kept.append((t, f["amount"]))
        state[f["card_id"]] = kept
        count, mean = len(kept), sum(y for _, y in kept) / len(kept)
        clock = t + timedelta(minutes=f["offset_minutes"])
        hour, day = clock.hour, clock.weekday()
        weekend = day >= 5
        deviation = 0.0 if count == 1 or mean <= 0 else min(abs(f["amount"] - mean) / mean, 5.0)
        risk = 0.8 if any(k in f["location"].lower() for k in ("unknown", "vpn", "tor", "proxy")) else 0.2
        norm = min(f["amount"] / 10000, 1.0)
        raw = tiered_points(count, hour, weekend, deviation, risk, norm)
        triggered = count > threshold
        if not (raw >= 50 or triggered):
            continue
        floor = 95 if count >= 10 else 80 if count >= 8 else 65 if count >= 6 else 55
        final = max(raw, floor) if triggered else raw
        level = "CRITICAL" if final >= 85 else "HIGH" if final >= 70 else "MEDIUM" if final >= 55 else "LOW"
        parts = []
        if triggered:
            parts.append(f"Velocity violation: {count} txns in 60s")
        if deviation > 2:
            parts.append(f"Unusual amount (deviation: {deviation:.1f}x)")
        if risk > 0.5:
            parts.append("High-risk location detected")
        if 2 <= hour <= 5:
            parts.append("Suspicious transaction time")
        reason = "; ".join(parts) if parts else (
            "ML model high confidence fraud prediction" if raw >= 80 else "Multiple risk factors detected")
        alerts[pos] = (raw / 100, final / 100, level, reason, triggered, count)
    return alerts


def detect_v1(records):
    """Strict profile: strict validation and cleaning, flat score, gate 70, floor 85."""
    accepted = []
    for topic, partition, offset, broker, value in records:
        err, obj = decode(value)
        if err:
            continue
        f = fields(obj)
        if strict_failures(f):
            continue
        f = dict(f, card_id=f["card_id"].strip(), amount=round(f["amount"], 2))
        accepted.append(((broker, partition, offset), (topic, partition, offset), f))
    accepted.sort(key=lambda r: r[0])
    state: dict[str, list] = {}
    alerts = {}
    for _, pos, f in accepted:
        t = f["event_time"]
        kept = [(x, y) for x, y in state.get(f["card_id"], []) if x >= t - timedelta(seconds=60)]
        kept.append((t, f["amount"]))
        state[f["card_id"]] = kept
        count, mean = len(kept), sum(y for _, y in kept) / len(kept)
        hour = (t + timedelta(minutes=f["offset_minutes"])).hour
        deviation = 0.0 if count == 1 or mean <= 0 else min(abs(f["amount"] - mean) / mean, 5.0)
        risk = 0.8 if any(k in f["location"].lower() for k in ("unknown", "vpn", "tor", "proxy")) else 0.2
        norm = min(f["amount"] / 10000, 1.0)
        raw = min(10 + (30 if count > 3 else 0) + (15 if 2 <= hour <= 5 else 0) + (20 if deviation > 2 else 0)
                  + round(risk * 20) + (10 if norm > 0.5 else 0), 100)
        triggered = count > 5
        if not (raw >= 70 or triggered):
            continue
        final = max(raw, 85) if triggered else raw
        level = "CRITICAL" if final >= 90 else "HIGH" if final >= 75 else "MEDIUM" if final >= 50 else "LOW"
        alerts[pos] = (f["card_id"], f["amount"], raw / 100, final / 100, level, triggered, count)
    return alerts
