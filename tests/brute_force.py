"""Naive pure-Python reference parsers for input files, built on the standard library's CSV reader."""

import csv
import math
from collections import defaultdict

csv.field_size_limit(1 << 24)


def number(text) -> float | None:
    try:
        value = float(text) if text.isascii() and "_" not in text else math.nan
    except (AttributeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def integer(text) -> int | None:
    if number(text) is None or set(text) & set(".eE"):
        return None
    return int(text) if -(2**63) <= int(text) < 2**63 else None


def split_line(text: str, separator: str) -> tuple[list[str], bool]:
    """Return the fields and whether the last has an unclosed quote, in which case it includes the sentinel line."""
    rows = list(csv.reader([text, "next"], delimiter=separator))
    return rows[0], len(rows) == 1


def field(fields: list[str], index: int) -> str | None:
    return (
        fields[index]
        if index < len(fields) and fields[index] not in ("", "NA", "NaN")
        else None
    )


def parse_csv_files(
    lines,
) -> dict[tuple[str, str, str], tuple[list[str], list[tuple[int, list[str] | None]]]]:
    """Return each CSV file's header and (line ID, fields) records. Fields are None for malformed lines."""
    lines_by_file = defaultdict(list)
    for line in sorted(lines, key=lambda line: line["line_no"]):
        if line["file_name"].endswith(".csv"):
            text = line["line_bytes"].decode(errors="replace").removesuffix("\r")
            lines_by_file[line["feed"], line["folder"], line["file_name"]].append(
                (line["line_id"], text)
            )
    files = {}
    for file_key, ((_, header_line), *data_lines) in lines_by_file.items():
        header, _ = split_line(header_line.removeprefix("\N{BYTE ORDER MARK}"), ",")
        parsed = (
            (line_id, *split_line(text, ",")) for line_id, text in data_lines if text
        )
        records = [
            (line_id, None if unclosed or len(fields) > len(header) else fields)
            for line_id, fields, unclosed in parsed
        ]
        files[file_key] = header, records
    return files


def parse_csv_feed(lines, feed: str, parsers: dict, optional=()) -> list[tuple]:
    """Return the line ID, parsed values and status of every data line in each folder's input file."""
    inputs = {}
    for (file_feed, folder, name), content in sorted(parse_csv_files(lines).items()):
        if file_feed == feed and (feed == "students" or name == "Mall_Customers.csv"):
            inputs.setdefault(folder, content)
    rows = []
    for header, records in inputs.values():
        for line_id, fields in records:
            raw_values = {
                name: field(fields or [], header.index(name))
                for name in parsers
                if name in header
            }
            values = {
                name: parse(raw_values.get(name)) for name, parse in parsers.items()
            }
            if set(parsers) - set(optional) - set(header):
                rows.append((line_id, *[None] * len(parsers), "missing_column"))
            elif fields is None or any(
                text is not None and values[name] is None
                for name, text in raw_values.items()
            ):
                rows.append((line_id, *[None] * len(parsers), "malformed"))
            else:
                rows.append(
                    (
                        line_id,
                        *values.values(),
                        "incomplete" if None in raw_values.values() else "ok",
                    )
                )
    return rows
