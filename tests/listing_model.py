"""A brute-force, row-at-a-time model of the listing rules, used only to check the Spark jobs.

It follows the rules literally with Python's own JSON decoder, regular expressions and rounding,
over small inputs collected to the test process.
"""

from __future__ import annotations

import json
import math
import re

FIELDS = ("id", "raw_price", "living_area", "property_type", "municipality", "scraping_date")
_PRICE = re.compile(r"[0-9](?:[0-9\s]*[0-9])?")
_DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def parse_object(line):
    """The decoded object, or None when the text is not exactly one JSON object."""
    if line is None:
        return None
    try:
        obj = json.loads(line.strip())
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def typed_fields(obj):
    out = {}
    for name in FIELDS:
        v = obj.get(name)
        if name == "living_area":
            if isinstance(v, bool):
                out[name] = 1.0 if v else 0.0
            elif isinstance(v, (int, float)):
                out[name] = float(v)
            elif isinstance(v, str) and _DECIMAL.fullmatch(v.strip()):
                out[name] = float(v.strip())
            else:
                out[name] = None
        else:
            out[name] = v if isinstance(v, str) else None
    return out


def extract_price(raw):
    if raw is None:
        return None
    m = _PRICE.search(raw)
    if not m:
        return None
    digits = m.group(0).replace(" ", "")
    return float(digits) if re.fullmatch(r"[0-9]+", digits) else None


def normalize_date(d):
    if d is None:
        return None
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}" if len(d) == 8 else d


def ratio(price, area):
    r = price / area
    return round(r, 2) if math.isfinite(r) else r


def positive(x):
    return x is not None and not math.isnan(x) and x > 0


def derive(f):
    """(clean row or None, reject reason or None) for typed raw fields."""
    if any(f[n] is None for n in FIELDS):
        return None, "invalid_field"
    price = extract_price(f["raw_price"])
    if price is None:
        return None, "no_price"
    area = f["living_area"]
    if area <= 0:
        return None, "non_positive_area"
    r = ratio(price, area)
    if not (positive(price) and positive(area) and positive(r)):
        return None, "non_positive_measure"
    row = {
        "id": f["id"],
        "scraping_date": normalize_date(f["scraping_date"]),
        "property_type": f["property_type"],
        "municipality": f["municipality"],
        "price": price,
        "living_area": area,
        "price_per_square_meter": r,
    }
    return row, None


def tag_line(line):
    obj = parse_object(line)
    if obj is None:
        return None, "malformed_json"
    return derive(typed_fields(obj))


def first_per_id(rows, order_key):
    best = {}
    for r in sorted(rows, key=order_key):
        best.setdefault(r["id"], r)
    return list(best.values())


def passes(r, lo=500.0, hi=15000.0, types=("apartment", "house"), min_date="2020-03-05"):
    x = r["price_per_square_meter"]
    return (
        x is not None
        and r["property_type"] in types
        and r["scraping_date"] is not None
        and r["scraping_date"] > min_date
        and not math.isnan(x)
        and lo <= x <= hi
    )
