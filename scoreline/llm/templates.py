"""A small template language for chat formats, compiled to Python closures.

Templates are text with ``{{ expression }}`` and the blocks ``{% for x in y %}``,
``{% if %} {% elif %} {% else %}`` and ``{% generation %}``, which marks what a
model is to learn.  Expressions know names, fields, strings, ``+``, ``==``,
``!=``, ``and``, ``or``, ``not`` and the given filters; nothing in a template
can reach Python itself.  Parts that do not depend on the data are computed
once, when the template is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

Scope = dict[str, object]


@dataclass
class Rendered:
    """Output text and the spans of it that stand inside generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)


class TemplateError(ValueError):
    """The template does not follow the language."""


# Expression nodes: ("text", value), ("name", name), ("field", node, name),
# ("filter", node, name), ("not", node), (operator, left, right).
# Statement nodes: ("write", expression), ("for", name, expression, body),
# ("if", [(condition, body), ...]), ("generation", body).
Node = tuple

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*)|(==|!=|[+|.()]))""")
_ESCAPES = {"n": "\n", "t": "\t"}
_OPERATORS: list[dict[str, Callable[[object, object], object]]] = [
    {"or": lambda a, b: a or b},
    {"and": lambda a, b: a and b},
    {"==": lambda a, b: a == b, "!=": lambda a, b: a != b},
    {"+": lambda a, b: _shown(a) + _shown(b)},
]


def _shown(value: object) -> str:
    return "" if value is None else str(value)


class _Expression:
    """Parser of one expression, by operator precedence."""

    def __init__(self, source: str) -> None:
        self.tokens: list[tuple[str, str]] = []
        at = 0
        source = source.strip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected {source[at:]!r}")
            kind = ("text", "name", "sign")[match.lastindex - 1]
            self.tokens.append((kind, match[match.lastindex]))
            at = match.end()
        self.at = 0

    def peek(self) -> str:
        kind, value = self.tokens[self.at] if self.at < len(self.tokens) else ("", "")
        return "" if kind == "text" else value

    def take(self) -> tuple[str, str]:
        if self.at == len(self.tokens):
            raise TemplateError("the expression ends too early")
        self.at += 1
        return self.tokens[self.at - 1]

    def whole(self) -> Node:
        node = self.level(0)
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def level(self, depth: int) -> Node:
        if depth == len(_OPERATORS):
            return self.operand()
        node = self.level(depth + 1)
        while self.peek() in _OPERATORS[depth]:
            operator = self.take()[1]
            node = (operator, node, self.level(depth + 1))
        return node

    def operand(self) -> Node:
        kind, value = self.take()
        if kind == "text":
            node: Node = ("text", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), value[1:-1], flags=re.DOTALL))
        elif value == "not":
            return ("not", self.operand())
        elif value == "(":
            node = self.level(0)
            if self.take()[1] != ")":
                raise TemplateError("a parenthesis stays open")
        elif kind == "name":
            node = ("name", value)
        else:
            raise TemplateError(f"unexpected {value!r}")
        while self.peek() in (".", "|"):
            mark = self.take()[1]
            kind, name = self.take()
            if kind != "name":
                raise TemplateError(f"{name!r} is no name")
            node = ("field" if mark == "." else "filter", node, name)
        return node


def parse(source: str) -> list[Node]:
    """Syntax tree of a template."""
    root: list[Node] = []
    stack: list[tuple[str, list[Node]]] = [("", root)]
    for part in _TAG.split(source):
        body = stack[-1][1]
        if part.startswith("{{"):
            body.append(("write", _Expression(part[2:-2]).whole()))
        elif not part.startswith("{%"):
            if part:
                body.append(("write", ("text", part)))
        else:
            _statement(part[2:-2].strip(), stack)
    if len(stack) > 1:
        raise TemplateError(f"{stack[-1][0]} is not closed")
    return root


def _statement(tag: str, stack: list[tuple[str, list[Node]]]) -> None:
    word, _, rest = tag.partition(" ")
    kind, body = stack[-1]
    inner: list[Node] = []
    if word == "for" and (match := re.fullmatch(r"\s*([A-Za-z_]\w*)\s+in\s+(.+)", rest, re.DOTALL)):
        body.append(("for", match[1], _Expression(match[2]).whole(), inner))
        stack.append(("for", inner))
    elif word == "if":
        body.append(("if", [(_Expression(rest).whole(), inner)]))
        stack.append(("if", inner))
    elif word in ("elif", "else") and kind == "if":
        stack.pop()
        condition = _Expression(rest).whole() if word == "elif" else ("text", "otherwise")
        stack[-1][1][-1][1].append((condition, inner))
        stack.append(("if", inner))
    elif word == "generation":
        body.append(("generation", inner))
        stack.append(("generation", inner))
    elif word == f"end{kind}" and kind:
        stack.pop()
    else:
        raise TemplateError(f"unexpected {tag!r}")


def fold(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Node:
    """The expression with every part that needs no data replaced by its value."""
    kind = node[0]
    if kind in ("text", "name"):
        return node
    parts = tuple(fold(part, filters) if isinstance(part, tuple) else part for part in node[1:])
    folded = (kind, *parts)
    if kind != "field" and all(part[0] == "text" for part in parts if isinstance(part, tuple)):
        return ("text", _expression(folded, filters)({}))
    return folded


def _expression(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], object]:
    kind = node[0]
    if kind == "text":
        return lambda scope: node[1]
    if kind == "name":
        return lambda scope: scope.get(node[1])
    inner = _expression(node[1], filters)
    if kind == "field":
        return lambda scope: value.get(node[2]) if isinstance(value := inner(scope), dict) else None
    if kind == "not":
        return lambda scope: not inner(scope)
    if kind == "filter":
        if node[2] not in filters:
            raise TemplateError(f"no filter named {node[2]!r}")
        apply = filters[node[2]]
        return lambda scope: apply(_shown(inner(scope)))
    operation = next(level[kind] for level in _OPERATORS if kind in level)
    other = _expression(node[2], filters)
    return lambda scope: operation(inner(scope), other(scope))


def _block(nodes: list[Node], filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope, Rendered], None]:
    steps: list[Callable[[Scope, Rendered], None]] = []
    constant = ""
    for node in [*nodes, ("end",)]:
        value = fold(node[1], filters) if node[0] == "write" else None
        if value and value[0] == "text":
            constant += _shown(value[1])
            continue
        if constant:
            steps.append(lambda scope, out, text=constant: out.write(text))
            constant = ""
        if value:
            steps.append(lambda scope, out, show=_expression(value, filters): out.write(_shown(show(scope))))
        elif node[0] != "end":
            steps.append({"for": _loop, "if": _choice, "generation": _generation}[node[0]](node, filters))

    def run(scope: Scope, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return run


def _loop(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope, Rendered], None]:
    _, name, source, nodes = node
    items, body = _expression(fold(source, filters), filters), _block(nodes, filters)

    def run(scope: Scope, out: Rendered) -> None:
        for item in items(scope) or ():
            body({**scope, name: item}, out)

    return run


def _choice(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope, Rendered], None]:
    branches = [(_expression(fold(test, filters), filters), _block(nodes, filters)) for test, nodes in node[1]]

    def run(scope: Scope, out: Rendered) -> None:
        for test, body in branches:
            if test(scope):
                body(scope, out)
                return

    return run


def _generation(node: Node, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope, Rendered], None]:
    body = _block(node[1], filters)

    def run(scope: Scope, out: Rendered) -> None:
        start = out.length
        body(scope, out)
        out.spans.append((start, out.length))

    return run


def compile_template(source: str, filters: Mapping[str, Callable[[str], str]]) -> Callable[[Scope], Rendered]:
    """A function that renders the template for the given names."""
    body = _block(parse(source), filters)

    def render(scope: Scope) -> Rendered:
        out = Rendered()
        body(scope, out)
        return out

    return render
