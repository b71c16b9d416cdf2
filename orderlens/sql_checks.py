"""DuckDB statements that state independently what a query must return.

Each ``operators/check_<name>.sql`` file is one statement over the source
tables (``order_items``, ``order_item_options``, ``date_dim``) registered as
views. Its first line names the shared common table expressions it needs,
in order, each written as ``alias`` or ``alias=file``; they are the other
``operators/*.sql`` files. Parameters appear as ``${name}``.

The statements are written differently from the Spark operators on
purpose (joins where the operators use one aggregation, whole-list ranking
where the operators search a band), so that agreement means something.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "operators"


def available() -> list[str]:
    """Names that have a check statement."""
    return sorted(p.stem.removeprefix("check_") for p in SQL_DIR.glob("check_*.sql"))


def check_sql(name: str, **params) -> str:
    """The full statement for ``name`` with its shared expressions and parameters filled in."""
    text = (SQL_DIR / f"check_{name}.sql").read_text()
    header, body = text.split("\n", 1)
    if not header.startswith("-- needs:"):
        raise ValueError(f"check_{name}.sql must start with a '-- needs:' line")
    ctes = []
    for need in (n.strip() for n in header.removeprefix("-- needs:").split(",")):
        if not need:
            continue
        alias, _, source = need.partition("=")
        ctes.append(f"{alias.strip()} AS (\n{(SQL_DIR / f'{(source or alias).strip()}.sql').read_text()}\n)")
    stmt = body
    if ctes:
        joiner = "\n" if body.lstrip().startswith(",") else "\n"
        stmt = "WITH " + ",\n".join(ctes) + joiner + body
    return Template(stmt).safe_substitute({k: str(v) for k, v in params.items()})
