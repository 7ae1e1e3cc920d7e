"""Reference implementations of the jobs in plain DuckDB SQL.

Each statement is stored in a `sql` directory next to its job and is named after the job. It is
written for clarity rather than scale, and expects the tables of a data directory to be registered
as views. The tests compare each job's output with that of its reference statement.
"""

import re
from importlib.resources import files

# Maps each cleaning-stage CTE prefix to its source student table.
STUDENT_SOURCES = {
    "current": "raw_students",
    "prior": "prior_students",
    "legacy": "legacy_students",
    "feed": "student_changes",
}
STAGES = ("raw", "parsed", "typed", "clean", "quarantine")


def load_statement(package: str, name: str) -> str:
    """Load the full SQL statement for a job in a subpackage, such as `plans` or `streaming`."""
    return with_cleaning_stages(render_fragment(package, name))


def list_statement_names(package: str) -> list[str]:
    """List the jobs in a package that have a SQL statement."""
    return sorted(
        path.name.removesuffix(".sql") for path in _sql_folder(package).iterdir()
    )


def render_fragment(package: str, name: str, /, **params: str) -> str:
    """Render a SQL file, expanding `${key}` variables and `${package/name key=value}` includes."""

    def expand_placeholder(match: re.Match) -> str:
        key, *arguments = match[1].split()
        if "/" not in key:
            return params[key]
        return render_fragment(
            *key.split("/"), **dict(argument.split("=") for argument in arguments)
        )

    template = _sql_folder(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([^}]+)\}", expand_placeholder, template)


def with_cleaning_stages(query: str) -> str:
    """Prepend the cleaning-stage CTEs that the query references, such as `legacy_clean`."""
    ctes = [
        render_fragment(
            "students",
            "cleaning_stages",
            prefix=prefix,
            table=table,
            header=(
                "change_id, change_type, changed_at, logged_at,"
                if prefix == "feed"
                else ""
            ),
        )
        for prefix, table in STUDENT_SOURCES.items()
        if re.search(rf"\b{prefix}_({'|'.join(STAGES)})\b", query)
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM (\n{query}\n)" if ctes else query


def _sql_folder(package: str):
    return files(f"rollbook.{package}").joinpath("sql")
