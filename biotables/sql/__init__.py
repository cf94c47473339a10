"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the table it computes and reads the source tables as
views under their own names.  The tests run them on DuckDB and compare the
Spark results with them.
"""

from __future__ import annotations

from importlib import resources


import re

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """Text of the reference SQL ``<name>.sql``.

    ``{{part}}`` inside a file stands for the shared fragment ``_part.sql``
    (common table expressions used by several queries).
    """
    return _INCLUDE.sub(lambda m: load("_" + m.group(1)).strip(), _read(name))


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )
