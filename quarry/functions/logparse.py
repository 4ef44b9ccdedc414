"""Combined-log-format parsing as native regular-expression columns.

The line is matched once: ``regexp_replace`` rewrites a matching line into its
nine groups joined by NUL, and ``split`` cuts them apart. Lines that already
contain NUL (binary junk) take a slower per-group path so a NUL inside a field
can never shift the split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What each field of an access line may hold, in order.
_FIELD_PATTERNS = {
    "ip": r"[0-9.]+",
    "ident": r"\S+",
    "user": r"\S+",
    "time": r"[0-9A-Za-z_:/]+\s[-+][0-9]{4}",
    "request": r".+?",
    "status": r"[0-9]{3}",
    "bytes": r"-|[0-9]+",
    "referer": r'[^"]+',
    "agent": r'[^"]+',
}
FIELDS = list(_FIELD_PATTERNS)

# How the fields stand in a line; anything may follow them.
_LAYOUT = '^{ip} {ident} {user} \\[{time}\\] "{request}" {status} {bytes} "{referer}" "{agent}".*'
ACCESS_LOG_PATTERN = _LAYOUT.format(**{name: f"({pattern})" for name, pattern in _FIELD_PATTERNS.items()})

ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

_NUL = "\u0000"
# Same pattern with a tail that also swallows line breaks, so the whole line is replaced.
_REWRITE_PATTERN = ACCESS_LOG_PATTERN[: -len(".*")] + "(?s:.*)"
_REWRITE = _NUL.join(f"${i}" for i in range(1, 10))


def access_log_groups(line: Column) -> Column:
    """array<string> of the nine groups, or null when the line does not match."""
    rewritten = F.regexp_replace(line, _REWRITE_PATTERN, _REWRITE)
    fast = F.when(F.instr(rewritten, _NUL) > 0, F.split(rewritten, r"\x00", -1))
    first = F.regexp_extract(line, ACCESS_LOG_PATTERN, 1)
    slow = F.when(first != "", F.array(*[F.regexp_extract(line, ACCESS_LOG_PATTERN, i) for i in range(1, 10)]))
    return F.when(F.instr(line, _NUL) > 0, slow).otherwise(fast)


def parse_access_log(line: Column) -> Column:
    """A struct of typed access-log fields; all null but ``parsed`` when the line does not parse."""
    groups = access_log_groups(line)

    def grp(name: str) -> Column:
        return groups[FIELDS.index(name)]

    raw_bytes = grp("bytes")
    return F.struct(
        groups.isNotNull().alias("parsed"),
        grp("ip").alias("ip"),
        grp("ident").alias("ident"),
        grp("user").alias("user"),
        F.try_to_timestamp(grp("time"), F.lit(ACCESS_LOG_TIME_FORMAT)).alias("ts"),
        grp("request").alias("request"),
        grp("status").cast("int").alias("status"),
        F.when(raw_bytes != "-", raw_bytes.try_cast("long")).alias("bytes"),
        grp("referer").alias("referer"),
        grp("agent").alias("agent"),
    )
