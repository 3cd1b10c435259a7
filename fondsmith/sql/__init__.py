"""Reference implementations of the jobs in plain DuckDB SQL, assuming default settings.

Each job's query is in the `sql` directory next to its module, and the tests compare their
results. The queries share no code with the jobs and are not designed to scale. Shared relations,
such as `judged_packages`, are defined once in this directory.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the job's self-contained query over the archive's tables, or None if it has none."""
    package = job.__module__.rpartition(".")[0]
    file = files(package).joinpath("sql", f"{job.__name__}.sql")
    return complete(file.read_text("utf-8")) if file.is_file() else None


def complete(query: str) -> str:
    """Prepend the shared relations that the query depends on as CTEs."""
    shared_ctes = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files(__package__).iterdir()
        if file.name.endswith(".sql")
    }
    required_ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_ctes:
                definition = shared_ctes.pop(name)
                collect_dependencies(definition)
                required_ctes[name] = definition

    collect_dependencies(query)
    if not required_ctes:
        return query
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in required_ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"
