"""SQL statements of what queries return, for checking the Spark jobs.

Each ``<query>.sql`` file lives in a ``sql`` folder beside the module that
implements the query. The statements use DuckDB's dialect over views named
after the tables (``click_capture``, ``display_capture``, ``ad_topic_records``,
``ip_blocklist``) and state the result directly, without the Spark plan's
tricks, so they can be compared with the jobs on small tables.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["adquality.operators", "adquality.plans", "adquality.sources", "adquality.streaming"]


def statements() -> dict[str, str]:
    """Every available statement, keyed by query name."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        folder = resources.files(package).joinpath("sql")
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def statement(name: str) -> str | None:
    return statements().get(name)
