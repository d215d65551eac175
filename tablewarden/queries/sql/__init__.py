"""What the queries return, stated independently as plain SQL for DuckDB. The tests compare the two.

A file may start with `-- uses: a, b` to read the results of other files as if they were tables.
"""

import re
from importlib import resources

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def names() -> list[str]:
    """The names of all results that have SQL."""
    files = (file.name for file in resources.files(__name__).iterdir())
    return sorted(name.removesuffix(".sql") for name in files if name.endswith(".sql"))


def statement(name: str) -> str:
    """One self-contained statement for the named result, over the warehouse's tables."""
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        if part not in parts:
            text = (
                resources.files(__name__)
                .joinpath(f"{part}.sql")
                .read_text(encoding="utf-8")
            )
            for line in _USES_PATTERN.findall(text):
                for used in line.split(", "):
                    add(used)
            parts[part] = text

    add(name)
    definitions = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
