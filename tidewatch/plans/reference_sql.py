"""Reference SQL (DuckDB) stating what the named jobs return, used to test them.

Each `sql/<job>.sql` file is one query over views named after the raw tables
(`roster_rows`, `metric_rows`, `note_rows`, `model_replies`). Shared steps live in
`sql/typed_inputs.sql` (cleaning) and `sql/scores.sql` (scoring) and are spliced in
where a query names them.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

from tidewatch.config import DEFAULT_AS_OF

_BLOCKS = ("typed_inputs", "scores", "reply_checks", "templates", "snapshot_scores")


def _read(name: str) -> str:
    return resources.files("tidewatch.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    files = resources.files("tidewatch.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name[:-4] not in _BLOCKS)


def query(name: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    text = _read(name)
    # `{query:<name>}` is another job's whole reference query, used as a subquery.
    for other in re.findall(r"\{query:(\w+)\}", text):
        text = text.replace("{query:" + other + "}", query(other, as_of))
    # `{scores:<table>}` scores another profile-shaped CTE than `profile`.
    for table in re.findall(r"\{scores:(\w+)\}", text):
        text = text.replace("{scores:" + table + "}", _read("scores").replace("FROM profile)", f"FROM {table})"))
    for block in _BLOCKS:
        text = text.replace("{" + block + "}", _read(block))
    return text.replace("{as_of}", as_of.isoformat())


def all_queries(as_of: dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    return {n: query(n, as_of) for n in names()}
