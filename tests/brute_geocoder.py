"""A slow, literal, single-process geocoder used only to check the Spark plans.

It follows the matching rules step by step with plain Python data structures:
Unicode decomposition from ``unicodedata``, token lists for parsing, a full
edit-distance scan of every street in the locality, and exact fractions for
interpolation. It shares no code with the library.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from fractions import Fraction

ABBR = {
    "STREET": "ST", "AVENUE": "AVE", "ROAD": "RD", "BOULEVARD": "BLVD", "DRIVE": "DR", "LANE": "LN",
    "COURT": "CT", "PLACE": "PL", "PARKWAY": "PKWY", "HIGHWAY": "HWY", "NORTH": "N", "SOUTH": "S",
    "EAST": "E", "WEST": "W",
}
SUF = {"ST", "AVE", "RD", "BLVD", "DR", "LN", "CT", "PL", "PKWY", "HWY", "WAY"}
STATES = set(
    "AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT NE NV NH NJ NM NY NC "
    "ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC".split()
)
HN = re.compile(r"[A-Z]?[0-9]{1,6}")


def normalize(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.upper())
    folded = "".join(ch for ch in decomposed if unicodedata.category(ch)[0] != "M")
    cleaned = re.sub(r"[^A-Z0-9]+", " ", folded).strip()
    if not cleaned:
        return None
    return " ".join(ABBR.get(t, t) for t in cleaned.split(" "))


def parse(norm):
    if norm is None:
        return None
    t = norm.split(" ")
    if len(t) >= 2 and re.fullmatch(r"[0-9]{4}", t[-1]) and re.fullmatch(r"[0-9]{5}", t[-2]):
        t = t[:-1]
    zip_ = state = prenum = number = street = city = None
    if t and re.fullmatch(r"[0-9]{5}", t[-1]):
        zip_, t = t[-1], t[:-1]
    if t and t[-1] in STATES:
        if t[-1] != "CT" or not HN.fullmatch(t[0]) or any(x in SUF for x in t[:-1]):
            state, t = t[-1], t[:-1]
    if t and HN.fullmatch(t[0]):
        first = t[0]
        prenum = first[0] if first[0].isalpha() else None
        number = first[1:] if first[0].isalpha() else first
        t = t[1:]
    cut = next((i for i in range(1, len(t)) if t[i] in SUF), None)
    if cut is not None:
        street = " ".join(t[: cut + 1])
        city = " ".join(t[cut + 1:]) or None
    elif number is not None:
        street = " ".join(t) or None
    else:
        city = " ".join(t) or None
    return dict(prenum=prenum, number=number, street=street, city=city, state=state, zip=zip_)


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def micro(x):
    v = x * 1e6
    return math.floor(v + 0.5) if v >= 0 else -math.floor(-v + 0.5)


def centre(total, count):
    return ((total + count) // (2 * count)) / 1e6


class Gaz:
    def __init__(self, segments):
        self.segs = []
        for s in segments:
            s = dict(s)
            s["street_norm"] = normalize(s["street"])
            s["city_norm"] = normalize(s["city"])
            for k in ("from_lat", "from_lon", "to_lat", "to_lon"):
                s[k + "_u"] = micro(s[k])
            self.segs.append(s)
        self.streets = self._centres(lambda s: (s["zip"], s["street_norm"]))
        self.zips = self._centres(lambda s: s["zip"])
        self.cities = self._centres(lambda s: (s["city_norm"], s["state"]))
        self.by_street = defaultdict(list)
        for s in self.segs:
            self.by_street[(s["zip"], s["street_norm"])].append(s)
        self.city_zips = defaultdict(set)
        for s in self.segs:
            self.city_zips[s["city_norm"]].add((s["state"], s["zip"]))

    def _centres(self, key):
        groups = defaultdict(list)
        for s in self.segs:
            groups[key(s)].append(s)
        out = {}
        for k, g in groups.items():
            first = min(g, key=lambda s: s["segment_id"])
            slat = sum(s["from_lat_u"] + s["to_lat_u"] for s in g)
            slon = sum(s["from_lon_u"] + s["to_lon_u"] for s in g)
            out[k] = dict(first=first, lat=centre(slat, len(g)), lon=centre(slon, len(g)), n=len(g))
        return out


def _round_ratio(num, den):
    return math.floor(Fraction(num, den) + Fraction(1, 2))


def candidates(norm, gaz: Gaz):
    p = parse(norm)
    out = []
    matches = []
    if p["street"] is not None:
        if p["zip"] is not None and p["zip"] in gaz.zips:
            loc = {p["zip"]}
        elif p["city"] is not None:
            loc = {z for st, z in gaz.city_zips.get(p["city"], ()) if p["state"] is None or st == p["state"]}
        else:
            loc = set()
        pairs = []
        for (z, sn) in gaz.streets:
            if z in loc:
                d = lev(p["street"], sn)
                if d <= 2:
                    pairs.append((z, sn, d))
        if pairs:
            best = min(d for _, _, d in pairs)
            matches = [x for x in pairs if x[2] == best]
    for z, sn, d in matches:
        n = int(p["number"]) if p["number"] is not None else None
        hit = False
        for s in gaz.by_street[(z, sn)]:
            fn, tn = s["from_number"], s["to_number"]
            if n is None or fn is None or tn is None:
                continue
            if not (min(fn, tn) <= n <= max(fn, tn)):
                continue
            if fn % 2 == tn % 2 and n % 2 != fn % 2:
                continue
            if (s["prenum"] or "").upper() != (p["prenum"] or ""):
                continue
            hit = True

            def axis(f, t):
                if fn == tn:
                    return (s[f] + _round_ratio(s[t] - s[f], 2)) / 1e6
                return (s[f] + _round_ratio((s[t] - s[f]) * (n - fn), tn - fn)) / 1e6

            out.append(dict(segment_id=s["segment_id"], street=s["street"], zip=z, city=s["city"],
                            city_norm=s["city_norm"], state=s["state"], fips_county=s["fips_county"],
                            lat=axis("from_lat_u", "to_lat_u"), lon=axis("from_lon_u", "to_lon_u"),
                            prenum=p["prenum"], number=p["number"], precision="range", d=d, sn=sn))
        if not hit:
            c = gaz.streets[(z, sn)]
            f = c["first"]
            out.append(dict(segment_id=None, street=f["street"], zip=z, city=f["city"], city_norm=f["city_norm"],
                            state=f["state"], fips_county=f["fips_county"], lat=c["lat"], lon=c["lon"],
                            prenum=None, number=None, precision="street", d=d, sn=sn))
    if not matches:
        if p["zip"] is not None and p["zip"] in gaz.zips:
            c = gaz.zips[p["zip"]]
            f = c["first"]
            out.append(dict(segment_id=None, street=None, zip=p["zip"], city=f["city"], city_norm=f["city_norm"],
                            state=f["state"], fips_county=f["fips_county"], lat=c["lat"], lon=c["lon"],
                            prenum=None, number=None, precision="zip", d=None, sn=None))
        elif p["city"] is not None:
            for (cn, st), c in gaz.cities.items():
                if cn == p["city"] and (p["state"] is None or p["state"] == st):
                    f = c["first"]
                    out.append(dict(segment_id=None, street=None, zip=None, city=f["city"], city_norm=cn,
                                    state=st, fips_county=f["fips_county"], lat=c["lat"], lon=c["lon"],
                                    prenum=None, number=None, precision="city", d=None, sn=None))
    for c in out:
        pts = 0
        if c["precision"] in ("range", "street"):
            big = max(len(p["street"]), len(c["sn"]))
            pts += (50 * (big - c["d"])) // big
        pts += 20 if c["precision"] == "range" else 0
        pts += 15 if p["zip"] is not None and p["zip"] == c["zip"] else 0
        pts += 10 if p["city"] is not None and p["city"] == c["city_norm"] else 0
        pts += 5 if p["state"] is not None and p["state"] == c["state"] else 0
        c["score"] = pts / 100
    if not out:
        return []
    top = max(c["score"] for c in out)
    return [c for c in out if c["score"] == top]


def _nulls_last(v):
    return (v is None, v if v is not None else "")


def threshold(rows, gaz: Gaz, min_score=0.5):
    """One output dict per input row, as the thresholded geocode."""
    cache = {}
    out = []
    fields = ["street", "zip", "city", "state", "lat", "lon", "fips_county", "score", "prenum", "number",
              "precision"]
    for r in rows:
        norm = normalize(r["address"])
        res = dict(r)
        if norm is None:
            res.update({f: None for f in fields}, error="empty address", status="error")
            out.append(res)
            continue
        if norm not in cache:
            cs = candidates(norm, gaz)
            cs.sort(key=lambda c: (-c["score"], _nulls_last(c["state"]), _nulls_last(c["zip"]),
                                   _nulls_last(c["street"]), (c["segment_id"] is None, c["segment_id"] or 0)))
            cache[norm] = cs[0] if cs else None
        c = cache[norm]
        if c is None:
            res.update({f: None for f in fields}, error=None, status="no_match")
        else:
            status = "geocoded" if c["score"] >= min_score else "below_threshold"
            res.update({f: c[f] for f in fields}, error=None, status=status)
            if status != "geocoded":
                res["lat"] = res["lon"] = None
        out.append(res)
    return out
