"""A plain, character-by-character reader of the quoted export format, used as
the brute-force check of the distributed record assembly."""

from __future__ import annotations


def parse_file(lines: list[tuple[int, str]]) -> list[tuple[int, str, list[str]]]:
    """lines: (line_no, value) after the header, in order -> (first line, text, fields)."""
    records = []
    current = None
    state = "start"
    for line_no, value in lines:
        if current is None:
            current = {"line": line_no, "lines": [value], "fields": [], "buf": ""}
            state = "start"
        else:
            current["lines"].append(value)
            current["buf"] += "\n"
        j = 0
        while j < len(value):
            ch = value[j]
            if state == "start":
                if ch == '"':
                    state = "quoted"
                    j += 1
                else:
                    state = "plain"
                continue
            if state == "plain":
                if ch == "\t":
                    current["fields"].append(current["buf"])
                    current["buf"] = ""
                    state = "start"
                else:
                    current["buf"] += ch
                j += 1
                continue
            if state == "quoted":
                if ch == '"' and (j + 1 == len(value) or value[j + 1] == "\t"):
                    state = "closed"
                else:
                    current["buf"] += ch
                j += 1
                continue
            if state == "closed":
                current["fields"].append(current["buf"])
                current["buf"] = ""
                state = "start"
                j += 1
        if state == "quoted":
            continue
        current["fields"].append(current["buf"])
        records.append((current["line"], "\n".join(current["lines"]), current["fields"]))
        current = None
    if current is not None:
        current["fields"].append(current["buf"])
        records.append((current["line"], "\n".join(current["lines"]), current["fields"]))
    return records


def parse_export(rows: list[tuple[str, int, str]]) -> dict[tuple[str, int], tuple[str, list[str]]]:
    """rows: (file_name, line_no, value) -> {(file, first line): (text, fields)}."""
    by_file: dict[str, list[tuple[int, str]]] = {}
    for file_name, line_no, value in rows:
        if line_no >= 2:
            by_file.setdefault(file_name, []).append((line_no, value))
    out = {}
    for file_name, lines in by_file.items():
        for line, text, fields in parse_file(sorted(lines)):
            out[(file_name, line)] = (text, fields)
    return out
