"""Build safely escaped Spark SQL strings for expressions generated over hundreds of columns.

Parsing a SQL string takes a single JVM call, whereas the equivalent ``Column`` tree takes one call
per node. For wide tables that is the difference between milliseconds and seconds of planning.
"""

import math
from collections.abc import Iterable, Mapping


def quote(name: str) -> str:
    """Return ``name`` as a backtick-quoted identifier, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: object) -> str:
    """Return a SQL literal that Spark parses back to exactly ``value``."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int)):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, str):
        # Escape dollar signs to prevent Spark's ${...} variable substitution inside the string.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        )
        return f"'{escaped}'"
    if isinstance(value, Mapping):
        return f"map({', '.join(literal(part) for entry in value.items() for part in entry)})"
    if isinstance(value, Iterable):
        return array_expr(literal(element) for element in value)
    raise TypeError(f"no SQL constant for {type(value).__name__}")


def array_expr(expressions: Iterable[str]) -> str:
    """Return a SQL array of the given expressions."""
    return f"array({', '.join(expressions)})"


def struct_expr(fields: Mapping[str, str]) -> str:
    """Return a SQL struct with one named field per expression."""
    return f"struct({', '.join(alias_expressions(fields))})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Return ``expression AS name`` for every entry."""
    return [
        f"{expression} AS {quote(name)}" for name, expression in expressions.items()
    ]


def exclude_from_codegen(expression: str) -> str:
    """Exclude a very long expression from whole-stage code generation, without changing its value.

    Whole-stage codegen would fuse it with adjacent operators into one method too large for the JVM
    to compile. Adding a higher-order function makes Spark compile it separately, in small methods.
    """
    return f"if(exists(array(true), always -> always), {expression}, NULL)"
