"""Readings from lines in which newlines were lost, so that one record begins where another ends."""

from __future__ import annotations

import re

_LONGS = range(-(1 << 63), 1 << 63)
# Id, timestamp and temperature, the last as long as it can be read, with control characters and spaces around it.
_RECORD = re.compile(
    r"([^,]*),([+-]?[0-9]+),"
    r"([\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*)"
)


def glued_readings(line: str | None) -> list[tuple[int, str, int, float]]:
    """``pos, id, timestamp, temperature`` of each record in a line; none if it can't be read to its end.

    A comma after a temperature ends the records: what follows are further fields, which are ignored.
    """
    found: list[tuple[int, str, int, float]] = []
    at = 0
    while line and (record := _RECORD.match(line, at)):
        name, time, temperature = record.groups()
        if int(time) not in _LONGS:
            break
        found.append((len(found), name, int(time), float(temperature.strip("".join(map(chr, range(0x21)))))))
        at = record.end()
        if line[at : at + 1] in ("", ","):
            return found
    return []
