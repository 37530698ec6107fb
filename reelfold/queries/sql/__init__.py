"""DuckDB SQL that states what the queries return. The tests compare the two.

Each file defines one relation over the raw tables. A line `-- uses: a, b` names the other files
that it builds on.
"""

from pathlib import Path

FOLDER = Path(__file__).parent

_USES_PREFIX = "-- uses:"


def names(*folders: Path) -> set[str]:
    """The relations that are defined in `folders`, by default this one."""
    return set(_find_sql_files(folders))


def statement(name: str, *folders: Path) -> str:
    """One self-contained SELECT for the relation `name`."""
    files, parts = _find_sql_files(folders), {}

    def include(relation: str) -> None:
        if relation in parts:
            return
        text = files[relation].read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_PREFIX):
                for used in line.removeprefix(_USES_PREFIX).split(","):
                    include(used.strip())
        parts[relation] = text

    include(name)
    definitions = ",\n".join(
        f"{relation} AS (\n{text})" for relation, text in parts.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _find_sql_files(folders: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in folders or (FOLDER,)
        for path in folder.glob("*.sql")
    }
