"""Detect elements hidden by a page's embedded style sheets.

Selectors made of a tag, classes and an id are matched exactly. Any other rule depends on the
viewport, user interaction or other elements, so it may show an element but never hide one.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping
from itertools import count
from typing import NamedTuple

_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_ARGUMENTS = re.compile(r"\([^()]*+\)|\[[^\[\]]*+\]")
_DISPLAY = re.compile(
    r"(?:^|;)\s*+display\s*+:\s*+([^;!]++)(!\s*+important)?", re.IGNORECASE
)
_NAME = re.compile(r"[.#]?(?:[\w-]|\\.)++")
_COMPOUND = re.compile(rf"(?:{_NAME.pattern})*+")


class _Rule(NamedTuple):
    """A `display` rule, ordered by cascade precedence. The highest matching rule applies."""

    important: bool
    specificity: tuple[float, ...]
    place: int
    hides: bool


class StyleSheets:
    """The `display` rules parsed so far, each indexed by one of its simple selectors."""

    def __init__(self) -> None:
        self._rules: dict[str, dict[frozenset[str], _Rule]] = defaultdict(dict)
        self._places = count()

    def add(self, css: str, media: str = "") -> None:
        """Parse a style sheet that applies to the given `media`. Malformed CSS is tolerated."""
        media_applies = media.strip().lower() in ("", "all", "screen")
        parts = re.split("([{}])", _COMMENT_OR_STRING.sub("", css))
        preludes = []
        for text, brace in zip(parts[:-1:2], parts[1::2], strict=True):
            if brace == "{":
                preludes.append(text.rpartition(";")[2])
            elif preludes:
                selectors = _ARGUMENTS.sub(":", preludes.pop())
                if declarations := _DISPLAY.findall(text):
                    value, important = max(
                        reversed(declarations), key=lambda match: bool(match[1])
                    )
                    unconditional = (
                        media_applies and not preludes and "(" not in selectors
                    )
                    hides = value.strip().lower() == "none"
                    for selector in selectors.split(","):
                        self._note(
                            selector.strip(), hides, bool(important), unconditional
                        )

    def hide(self, tag: str, attributes: Mapping[str, str]) -> bool:
        """Return whether the style sheets unconditionally hide this element."""
        if not self._rules:
            return False
        classes = (f".{name}" for name in attributes.get("class", "").split())
        names = {"", tag, f"#{attributes.get('id', '')}", *classes}
        matching_rules = [
            rule
            for name in names & self._rules.keys()
            for required_names, rule in self._rules[name].items()
            if required_names <= names
        ]
        return bool(matching_rules) and max(matching_rules).hides

    def _note(
        self, selector: str, hides: bool, important: bool, unconditional: bool
    ) -> None:
        subject = _COMPOUND.match(re.split(r"[\s>+~]", selector)[-1])[0]
        unescaped = (re.sub(r"\\(.)", r"\1", name) for name in _NAME.findall(subject))
        names = [
            name if name.startswith((".", "#")) else name.lower() for name in unescaped
        ]
        if unconditional and names and subject == selector:
            specificity = (subject.count("#"), subject.count("."), len(names))
        elif hides:
            return
        else:
            specificity = (math.inf,)
        rule = _Rule(important, specificity, next(self._places), hides)
        bucket = self._rules[names[-1] if names else ""]
        required_names = frozenset(names)
        bucket[required_names] = max(rule, bucket.get(required_names, rule))
