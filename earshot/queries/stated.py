"""Reference implementations of the queries in DuckDB SQL, loaded from the ``sql`` directory.

The statements favour readability over performance and share no logic with the Spark code.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"
_USES_PREFIX = "-- uses: "
_USES_ALONE_PREFIX = "-- uses alone: "


def list_sql_results() -> list[str]:
    """Return the names of all results that have a reference SQL definition."""
    return sorted(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def load_result_sql(name: str) -> str:
    """Return the complete SQL for a result. It expects views named after the input tables."""
    return prepend_dependency_ctes(f"{_USES_PREFIX}{name}\nSELECT * FROM {name}")


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the dependencies listed on a statement's first line as common table expressions.

    An entry ``source as alias`` substitutes the result ``source`` wherever ``alias`` is referenced.
    A result with a ``uses alone`` header scopes such substitutions to its own definition.
    """
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header = sql.lstrip().partition("\n")[0]
        for entry in (
            header.removeprefix(_USES_PREFIX).split(", ")
            if header.startswith(_USES_PREFIX)
            else ()
        ):
            source, _, alias = entry.partition(" as ")
            if (alias or source) not in ctes:
                definition = (_SQL_DIR / f"{source}.sql").read_text(encoding="utf-8")
                if definition.startswith(_USES_ALONE_PREFIX):
                    definition = prepend_dependency_ctes(
                        definition.replace(_USES_ALONE_PREFIX, _USES_PREFIX)
                    )
                collect_dependencies(definition)
                ctes[alias or source] = definition

    collect_dependencies(statement)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{statement}"
