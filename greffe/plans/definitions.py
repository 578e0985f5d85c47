"""Helpers for loading the SQL definitions of job results."""

import re
from importlib.resources import files

_SQL_DIR = files("greffe.plans") / "sql"


def has_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def read_definition(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(statement: str) -> list[str]:
    """Return the names of the definitions a statement depends on, directly or transitively, in topological order."""
    direct_deps = filter(
        has_definition, dict.fromkeys(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement))
    )
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(read_definition(name)), name)
        )
    )


def inline_definitions(statement: str) -> str:
    """Inline a statement's dependencies as common table expressions, so it reads only from input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{read_definition(name)})"
        for name in resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def definition(name: str) -> str:
    """Return the self-contained SQL that defines the result of the job ``name``."""
    return inline_definitions(read_definition(name))
