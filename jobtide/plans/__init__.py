"""Jobs over a folder of capture tables: each takes ``(spark, data_dir)``.

Some jobs have a reference statement in SQL beside them (``<name>.sql``),
written against the same tables as views, which states the result without
Spark; the tests compare the two.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def reference_names() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
