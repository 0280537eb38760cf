"""Small inputs made up for the tests: prose with a repeated word, and readings with a late one and a shared id prefix."""

TEXT_LINES = ["rain on slate", "rain falls", "slate and rain", "cold rain", "north"]

READINGS_SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"


def sensor_rows():
    """``(seq, id, timestamp, temperature)``; the fourth reading is older than the third, and ``probe_2`` begins ``probe_21``."""
    return [
        (1, "probe_21", 1772400130, -3.5),
        (2, "probe_2", 1772400100, 31.25),
        (3, "probe_21", 1772400190, 18.75),
        (4, "probe_21", 1772400170, 12.0),
        (5, "probe_5", 1772400145, 44.5),
        (6, "probe_2", 1772400160, 30.0),
        (7, "probe_5", 1772400205, 47.0),
    ]
