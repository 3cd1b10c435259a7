"""Literals, blanks, lists and structs."""

from collections.abc import Iterable, Mapping


def quoted(text: str) -> str:
    """A string literal that stands for exactly `text`."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Whether `value` is among the given texts; false for null."""
    return f"coalesce({value} IN ({', '.join(map(quoted, choices))}), false)"


def map_value(value: str, table: Mapping[str, str]) -> str:
    """The text that the mapping `table` gives for `value`; null when it gives none."""
    if not table:
        return "string(NULL)"
    entries = ", ".join(f"{quoted(key)}, {quoted(text)}" for key, text in table.items())
    return f"try_element_at(map({entries}), {value})"


def matches(text: str, pattern: str) -> str:
    """Whether the whole of `text` matches the regular expression."""
    anchored = rf"^(?:{pattern})\z"
    return f"({text} RLIKE {quoted(anchored)})"


def is_blank(text: str) -> str:
    """Blank means null or empty; white space is text."""
    return f"(coalesce({text}, '') = '')"


def null_if_blank(text: str) -> str:
    """The text, or null when it is blank."""
    return f"nullif({text}, '')"


def size_or_zero(items: str) -> str:
    """The length of a list; a null list has no elements."""
    return f"coalesce(array_size({items}), 0)"


def array_or_empty(items: str) -> str:
    return f"coalesce({items}, array())"


def array_expr(*items: str) -> str:
    return f"array({', '.join(items)})"


def struct_expr(**fields: str) -> str:
    pairs = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"named_struct({pairs})"
