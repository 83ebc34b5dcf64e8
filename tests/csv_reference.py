"""Line-by-line Python restatement of the upload parsing rules, used as a brute-force check."""

from __future__ import annotations

import math
import re

KNOWN = ["id", "Time", *[f"V{i}" for i in range(1, 29)], "Amount", "Class"]
NULLS = {"", "NaN", "nan", "NA"}
NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def parse(rows):
    """rows: (upload_id, line_no, line) -> (good {(upload, line_no): tuple}, bad set)."""
    heads = {}
    for u, n, line in rows:
        if n == 0 and u not in heads:
            text = line[:-1] if line.endswith("\r") else line
            text = text[1:] if text.startswith("﻿") else text
            heads[u] = [c.strip() for c in text.split(",")]
    good, bad = {}, set()
    for u, n, line in rows:
        if n < 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "" or text.startswith("#"):
            continue
        head = heads.get(u)
        if head is None:
            bad.add((u, n))
            continue
        cells = []
        for c in text.split(","):
            c = c.strip()
            if len(c) >= 2 and c.startswith('"') and c.endswith('"'):
                c = c[1:-1]
            cells.append(c)
        if len(cells) != len(head):
            bad.add((u, n))
            continue
        out, ok = [], True
        for name in KNOWN:
            if name not in head:
                out.append(None)
                continue
            cell = cells[head.index(name)]
            if cell in NULLS:
                out.append(None)
                continue
            if name == "Class":
                if not re.match(r"^[01](\.0)?$", cell):
                    ok = False
                out.append(int(float(cell)) if ok else None)
            elif name == "id":
                if not re.match(r"^[+-]?[0-9]+$", cell):
                    ok = False
                out.append(int(cell) if ok else None)
            else:
                if not NUMBER.match(cell):
                    ok = False
                out.append(float(cell) if ok else None)
        if ok:
            good[(u, n)] = tuple(out)
        else:
            bad.add((u, n))
    return good, bad


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12) or (math.isnan(a) and math.isnan(b))
    return a == b
