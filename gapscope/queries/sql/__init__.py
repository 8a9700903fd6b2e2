"""Reference SQL implementations of the queries, used as a readable specification in tests.

Each file contains one DuckDB statement over the extract's tables and may reference other
statements by name. They favour readability over performance and are not run by any job.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

# Macros that the statements call like functions; {0} and {1} are argument placeholders.
_SQL_MACROS = {
    "is_sound_date": "({0} IS NULL OR readable_time({0}) IS NOT NULL)",
    "readable_day": "CAST(readable_time({0}) AS DATE)",
    "readable_time": (
        r"(CASE WHEN {0} NOT LIKE '0000%' AND regexp_full_match({0}, "
        r"'\d{{4}}-\d\d-\d\d(T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?Z?)?') "
        r"THEN try_cast(rtrim({0}, 'Z') AS TIMESTAMP) END)"
    ),
    "number_text": (
        r"(CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') "
        r"THEN trim({0}, ' ') END)"
    ),
    "percent": "CAST(((2000 * ({0}) + sign({0}) * ({1})) // nullif(2 * ({1}), 0)) / 10 AS DOUBLE)",
    "strict_object": (
        r"(CASE WHEN NOT json_valid({0}) OR {0} NOT LIKE '{{%' THEN NULL "
        r"""WHEN NOT regexp_matches(regexp_replace({0}, '"([^"\\]|\\.)*"', '0', 'g'), """
        r"'(?i),\s*[\]}}]|nan|inf') THEN CAST({0} AS JSON) END)"
    ),
    "as_labs": (
        "(CASE WHEN json_type({0}) = 'ARRAY' THEN list_transform(CAST({0} AS JSON[]), lambda lab: "
        "CASE WHEN json_type(lab) = 'OBJECT' THEN struct_pack("
        "loinc_code := as_text(lab -> 'loinc_code'), value := as_number(lab -> 'value'), "
        "units := as_text(lab -> 'units'), date := as_text(lab -> 'date')) END) END)"
    ),
    "as_texts": (
        "(CASE WHEN json_type({0}) = 'ARRAY' "
        "THEN list_transform(CAST({0} AS JSON[]), lambda item: as_text(item)) END)"
    ),
    "as_text": "(CASE WHEN json_type({0}) = 'VARCHAR' THEN json_extract_string({0}, '$') END)",
    "as_flag": "(CASE WHEN json_type({0}) = 'BOOLEAN' THEN CAST({0} AS BOOLEAN) END)",
    "as_number": (
        "(CASE WHEN json_type({0}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({0} AS DOUBLE) END)"
    ),
    "stripped": "trim({0}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))",
    "mentions": "regexp_matches({0}, '(^|[^A-Za-z0-9])(?i:' || {1} || ')($|[^A-Za-z0-9])')",
}
# A macro argument may contain at most one level of nested parentheses.
_MACRO_ARG_PATTERN = r"((?:[^(),]|\([^()]*\))+)"


def list_statement_names() -> list[str]:
    """List all statement names, covering both queries and shared intermediate steps."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named statement with all of its dependencies inlined."""
    return build_standalone_sql(f"SELECT * FROM {name}")


def build_standalone_sql(query: str) -> str:
    """Inline dependencies as CTEs and expand macros so ``query`` runs on the base tables."""
    statement_names = set(list_statement_names())
    ctes = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statement_names and name not in ctes:
                body = (_SQL_DIR / f"{name}.sql").read_text("utf-8")
                collect_dependencies(body)
                ctes[name] = body

    collect_dependencies(query)
    ctes["answer"] = query
    sql = "WITH " + ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    for name, template in _SQL_MACROS.items():
        macro_pattern = re.compile(
            rf"\b{name}\({_MACRO_ARG_PATTERN}(?:,\s*{_MACRO_ARG_PATTERN})?\)"
        )
        sql = macro_pattern.sub(
            lambda match, template=template: template.format(*match.groups()), sql
        )
    return f"{sql}\nSELECT * FROM answer"
