"""Load the DuckDB reference queries (``.sql`` files) used to independently verify job results.

A query may reference the raw tables by name, as well as the typed views in ``star/views``. The SQL
favours readability over performance and is meant for small datasets only.
"""

from pathlib import Path

_PLANS_DIR = Path(__file__).parent

# Listed in dependency order: each view may reference earlier ones.
_VIEWS = (
    *("discharge_line", "fact", "keyed_discharge", "discharge", "infection"),
    *(
        "facility_record",
        "medical_facility",
        "facility_label",
        "facility_change",
        "facility_distance",
    ),
    *("json_member", "sound_member", "json_cell", "code_book_row", "code_book_entry"),
    *("apr_drg_code", "apr_mdc_code", "rule_finding"),
)


def _text(name: str) -> str:
    return (_PLANS_DIR / f"{name}.sql").read_text(encoding="utf-8")


def with_views(query: str) -> str:
    """Return a self-contained statement that prepends the typed views to ``query`` as CTEs."""
    ctes = ",\n".join(f"{name} AS (\n{_text(f'star/views/{name}')})" for name in _VIEWS)
    return f"WITH {ctes}\nSELECT * FROM (\n{query})"


def load_statement(name: str) -> str:
    """Load the query at ``<package>/<name>``, such as ``reports/cost_outliers``, and prepend the typed views."""
    return with_views(_text(name))
