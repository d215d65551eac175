"""Conversions between access levels, table privileges and rights bitmasks.

Aggregations represent each level as a *rights* bitmask, so levels can be merged with `bit_or`.
Merging `all` with any level yields `all`; any other two distinct levels yield `read_write`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The table privileges that each access level grants, in alphabetical order.
LEVEL_PRIVILEGES = {
    "read": ("SELECT",),
    "write": ("INSERT", "UPDATE"),
    "read_write": ("INSERT", "SELECT", "UPDATE"),
    "all": ("ALL",),
}
ACCESS_LEVELS = tuple(LEVEL_PRIVILEGES)

# The table privileges that ALL expands to.
ALL_PRIVILEGES = ("SELECT", "INSERT", "UPDATE", "DELETE", "DROP", "REFERENCES")

READ, WRITE, OWN = 1, 2, 4
LEVEL_RIGHTS = {
    "read": READ,
    "write": WRITE,
    "read_write": READ | WRITE,
    "all": READ | WRITE | OWN,
}
PRIVILEGE_RIGHTS = {
    "ALL": LEVEL_RIGHTS["all"],
    "INSERT": WRITE,
    "SELECT": READ,
    "UPDATE": WRITE,
}


def _case_when(col_name: str, mapping: dict) -> Column:
    branches = " ".join(
        f"WHEN {value!r} THEN {result}" for value, result in mapping.items()
    )
    return expr(f"CASE {col_name} {branches} END")


def level_to_rights(level_col: str) -> Column:
    """Convert an access level to its rights bitmask, or null if the level is invalid."""
    return _case_when(level_col, LEVEL_RIGHTS)


def rights_to_level(rights_col: str) -> Column:
    """Convert a rights bitmask to its access level, or null if no rights are set."""
    return _case_when(
        rights_col, {bits: repr(level) for level, bits in LEVEL_RIGHTS.items()}
    )


def level_to_privileges(level_col: str) -> Column:
    """Convert an access level to its sorted table privileges, or null if the level is invalid."""
    array_exprs = {
        level: f"array({', '.join(map(repr, privileges))})"
        for level, privileges in LEVEL_PRIVILEGES.items()
    }
    return _case_when(level_col, array_exprs)


def has_right(right: int, rights_col: str = "rights") -> Column:
    """Check whether the bitmask in `rights_col` includes `right`."""
    return expr(f"({rights_col} & {right}) != 0")
