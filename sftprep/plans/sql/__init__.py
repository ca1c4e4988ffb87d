"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each ``<name>.sql`` reads the tables as views under their own names.  A file
may open with ``-- with: a, b`` to use other files as common table
expressions; ``load`` resolves them, dependencies first.
"""

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [n.strip() for n in first[len("-- with:") :].split(",") if n.strip()]
    return []


def compose(body: str, needs=()) -> str:
    """``body`` preceded by the named files, and what they use, as common table expressions."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(_text(n)):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    for n in needs:
        visit(n)
    body = body.strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_text(n).strip().rstrip(';')}\n)" for n in order)
    return f"WITH {ctes}\n{body}"


def load(name: str) -> str:
    """The complete statement for ``name``, with its common table expressions."""
    text = _text(name)
    return compose(text, _needs(text))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
