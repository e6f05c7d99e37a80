"""Plain-Python statements of the layout and parsing rules, for checking the Spark jobs."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

SENTINELS = {"-5", "-6", "-8", "-9", "-66", "-88", "-99", "-666", "-888", "-999", "-6666", "-8888", "-9999",
             "-99999999", "-666666666", "-888888888", "-999999999", "-66.6666666", "-88.8888888", "-99.9999999"}
STATE = re.compile(r"^\s*(\d+)-\s*(\d+)\s+(.*?)\s*$")
NATIONAL = re.compile(r"^\s*(?:(\d+)\s*-\s*)?(\d+)\s+(.*?)\s*$")
PLAIN = re.compile(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$")


def specs_by_name(rows):
    out = defaultdict(list)
    for name, line_no, line in rows:
        out[name].append((line_no, line))
    return {k: sorted(v) for k, v in out.items()}


def legend(lines, national):
    out, seen = [], defaultdict(int)
    for line_no, line in lines:
        m = (NATIONAL if national else STATE).match(line)
        if not m:
            continue
        label = m.group(3).strip(" ")
        if national and label == "":
            continue
        start = int(m.group(1)) if m.group(1) else int(m.group(2))
        k = seen[label]
        seen[label] += 1
        out.append((line_no, start, int(m.group(2)), f"{label}.{k}" if k else label))
    return out


def cut(line, start, end):
    v = line[start - 1:end].strip(" ")
    return v or None


def catalog(lines, national):
    leg = legend(lines, national)
    skip = 18 if national else 20
    rows = []
    for line_no, line in lines:
        if line_no <= skip or line.strip(" ") == "":
            continue
        for _, s, e, label in leg:
            rows.append((line_no, label, cut(line, s, e)))
    return rows


def variables(lines):
    by_line = defaultdict(dict)
    for line_no, field, value in catalog(lines, False):
        by_line[line_no][field] = value
    out = []
    for line_no in sorted(by_line):
        f = by_line[line_no]
        name = f.get("Variable name")
        if name is None:
            continue
        out.append((name, int(f["Starting column of variable in ASCII file"]),
                    int(f["Ending column of variable in ASCII file"])))
    return out


def clean(v):
    if v is None:
        return None
    v = v.strip(" ")
    return None if v == "" or v in SENTINELS else v


def fixed_width_records(spec_rows, line_rows):
    specs = specs_by_name(spec_rows)
    out = []
    for file_name, line_no, line in line_rows:
        name = file_name.rsplit("/", 1)[-1][: -len(".asc")]
        spec = specs.get(name + ".loc")
        if spec is None or line_no <= 2:
            continue
        if line.endswith("\r"):
            line = line[:-1]
        for var, s, e in variables(spec):
            out.append((file_name, line_no, var, clean(line[s - 1:e])))
    return out


def csv_fields(line):
    if line.endswith("\r"):
        line = line[:-1]
    return next(csv.reader(io.StringIO(line), quotechar='"'))
