"""Reference SQL of the jobs, for DuckDB over the raw tables as views.

The SQL lives in ``plans/sql/*.sql`` as named blocks::

    -- block: name
    -- needs: other, blocks
    SELECT ...

Each block is one SELECT over the raw tables or over the blocks it needs. The
statement for a job is ``WITH`` every block it depends on (in dependency order)
followed by ``SELECT * FROM <job>``. Blocks may also read the stored tables in
``STORED``; whoever runs their statements provides those as views.
"""

from __future__ import annotations

from importlib import resources

#: Stored tables that reference SQL builds on; tests of their own cover them.
STORED = ("mrr_monthly_snapshot", "mrr_movement_report")


def _blocks() -> dict[str, tuple[list[str], str]]:
    blocks: dict[str, tuple[list[str], str]] = {}
    folder = resources.files("ledgerlens.plans") / "sql"
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if not entry.name.endswith(".sql"):
            continue
        name, needs, body = None, [], []
        for line in entry.read_text(encoding="utf-8").splitlines() + ["-- block: "]:
            if line.startswith("-- block:"):
                if name:
                    blocks[name] = (needs, "\n".join(body).strip())
                name, needs, body = line.split(":", 1)[1].strip(), [], []
            elif line.startswith("-- needs:") and name:
                needs = [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
            elif name:
                body.append(line)
    return blocks


def statement(job: str, blocks: dict[str, tuple[list[str], str]] | None = None) -> str:
    """The full DuckDB statement computing ``job``."""
    blocks = blocks or _blocks()
    order: list[str] = []

    def visit(name: str) -> None:
        if name in order or name in STORED:
            return
        for dep in blocks[name][0]:
            visit(dep)
        order.append(name)

    visit(job)
    ctes = ",\n".join(f"{n} AS (\n{blocks[n][1]}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM {job}"


def uses_stored(job: str, blocks: dict[str, tuple[list[str], str]]) -> bool:
    """Whether the job's SQL reads a stored table, directly or through other blocks."""
    return job in STORED or any(uses_stored(need, blocks) for need in blocks[job][0])


def oracle_statements(with_stored: bool = False) -> dict[str, str]:
    """Statements for every job whose reference SQL needs raw tables only, or also stored ones."""
    from ledgerlens import jobs as job_module

    blocks = _blocks()
    names = [n for n in blocks if callable(getattr(job_module, n, None))]
    return {n: statement(n, blocks) for n in names if with_stored or not uses_stored(n, blocks)}
